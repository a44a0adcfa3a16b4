"""How far a mean error can be trusted, by drawing the errors anew many times."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estimark.operators.metrics import checked

# How often the errors are drawn anew. The share of means below a bound is then
# within half a percentage point of the wanted one, two times in three.
DRAWS = 2000
# Shares of a Poisson variable of mean 1 that are 0, at most 1, at most 2, ...
_UP_TO = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(13)])
_BOUNDS = (_UP_TO * 2.0**32).astype(np.uint64)


def _times_drawn(row: np.ndarray, draws: int) -> np.ndarray:
    """How often each row is in each draw: one on average. It follows from the
    row's hash and the draw's number alone."""
    x = row.view(np.uint64)[:, None] + np.arange(1, draws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, by in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(by)
    x = (x ^ (x >> np.uint64(31))) >> np.uint64(32)
    times = np.zeros(x.shape, np.float64)
    for bound in _BOUNDS:
        times += x >= bound
    return times


def _drawn_sums(draws: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            frame = batch.to_pandas()
            for group, rows in frame.groupby(["run_id", "project"]):
                held = sums.setdefault(group, np.zeros((2, draws)))
                for at in range(0, len(rows), 1000):
                    times = _times_drawn(rows["row"].to_numpy()[at : at + 1000], draws)
                    held += [times.sum(axis=0), rows["abs_error"].to_numpy()[at : at + 1000] @ times]
        for (run_id, project), (times, total) in sums.items():
            yield pa.record_batch(
                {
                    "run_id": np.full(draws, run_id),
                    "project": [project] * draws,
                    "draw": np.arange(draws),
                    "times": times,
                    "total": total,
                }
            )

    return run


def mae_intervals(evidence: DataFrame, draws: int = DRAWS) -> DataFrame:
    """``run_id, project, test_size, mae, low, high``: each mean error with the
    range that holds 95% of the means of as many errors drawn with replacement.

    A row (``run_id, project, row_ord, abs_error``) is drawn a Poisson number of
    times, so all draws add up in one pass over the rows, wherever they are, and
    the same rows give the same range. A line counts alike in all runs, so runs
    can be compared.
    """
    rows = checked(evidence).select("run_id", "project", F.xxhash64("project", "row_ord").alias("row"), "abs_error")
    sums = rows.mapInArrow(_drawn_sums(draws), "run_id long, project string, draw long, times double, total double")
    means = sums.groupBy("run_id", "project", "draw").agg((F.sum("total") / F.nullif(F.sum("times"), F.lit(0.0))).alias("mean"))
    ends = means.groupBy("run_id", "project").agg(F.percentile("mean", F.array(F.lit(0.025), F.lit(0.975))).alias("ends"))
    found = rows.groupBy("run_id", "project").agg(F.count(F.lit(1)).alias("test_size"), F.avg("abs_error").alias("mae"))
    return found.join(ends, ["run_id", "project"]).select(
        "run_id", "project", "test_size", "mae",
        F.least(F.col("ends")[0], "mae").alias("low"), F.greatest(F.col("ends")[1], "mae").alias("high"),
    )
