"""Connected components of a link table, with no table held by the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estimark.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); a component is named
    by its least id. Links with a null end and links of an id to itself are
    ignored.

    Each pass takes the least label among neighbours and then that label's own
    label, so chains shorten by doubling. Labels are written to the shared
    checkpoint folder after each pass.
    """
    pairs = links.select("a", "b").filter("a IS NOT NULL AND b IS NOT NULL AND a <> b")
    both = checkpointed(pairs.union(pairs.select("b", "a")).distinct())
    labels = checkpointed(both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component")))
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near"))
        least = labels.join(near, labels["id"] == near["a"]).select("id", F.col("component").alias("old"), F.least("component", "near").alias("mid"))
        jump = labels.select(F.col("id").alias("mid"), F.col("component").alias("far"))
        new = checkpointed(least.join(jump, "mid").select("id", "old", F.least("mid", "far").alias("component")))
        done = new.filter("component <> old").isEmpty()
        labels = new.select("id", "component")
        if done:
            return labels
