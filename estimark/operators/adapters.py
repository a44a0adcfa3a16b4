"""Checking which adapters produced a run's scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estimark.functions.text import project_from_filename

SCORE_KEYS = ["run_id", "file_name", "line_no"]


def check_scoring_adapters(model_scores: DataFrame, score_adapters: DataFrame, model_registry: DataFrame) -> DataFrame:
    """``run_id, project, adapter_id, n_scores, status`` over distinct scores.

    ``status`` is 'own' for the adapter registered for the project, 'other' for
    one registered for other projects only, 'unknown' for one that is not
    registered and 'none' where no adapter was recorded. Scores and records are
    joined on their shared key, and the registry meets the counts only.
    """
    scores = model_scores.select(*SCORE_KEYS).distinct()
    recorded = score_adapters.select(*SCORE_KEYS, "adapter_id").dropDuplicates(SCORE_KEYS)
    counts = (
        scores.join(recorded, SCORE_KEYS, "left")
        .groupBy("run_id", project_from_filename("file_name").alias("project"), "adapter_id")
        .agg(F.count(F.lit(1)).alias("n_scores"))
    )
    own = model_registry.select("project", "adapter_id").distinct().withColumn("_own", F.lit(True))
    known = model_registry.select("adapter_id").distinct().withColumn("_known", F.lit(True))
    status = (
        F.when(F.col("adapter_id").isNull(), "none").when(F.col("_own"), "own").when(F.col("_known"), "other").otherwise("unknown")
    )
    return (
        counts.join(own, ["project", "adapter_id"], "left")
        .join(known, "adapter_id", "left")
        .select("run_id", "project", "adapter_id", "n_scores", status.alias("status"))
    )
