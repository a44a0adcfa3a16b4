"""Shared and per-project word weights fitted together.

The default fit gives two words that always occur together full credit each, and
settles the shared weights before it looks at a project. Here all weights are
chosen at once: they minimise the squared errors of the training lines plus
``penalty`` times the sum of the squared weights.

This is solved by conjugate gradients. Each step predicts all lines with some
weights and adds the results up by weight, which Spark does where the lines are.
The weights themselves stay on the driver: there are at most as many as the
vocabulary has ids, for each project and once more, however many lines there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estimark.config import ModelConfig
from estimark.operators.model import training_lines, with_token_ids
from estimark.session import checkpointed, ship_package

TOLERANCE = 1e-11
MOST_STEPS = 1000


def _sums(keys: Broadcast, weights: Broadcast | None):
    """(place, value): for each weight the sum over its occurrences of a line's
    prediction, or of its ``rest`` if there are no weights yet, divided by the
    number of the line's tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(keys.value))
        for batch in batches:
            if not batch.num_rows:
                continue
            listed = batch.column("keys")
            size = listed.value_lengths().to_numpy()
            place = np.searchsorted(keys.value, listed.flatten().to_numpy())
            if weights is None:
                value = batch.column("rest").to_numpy()
            else:
                value = np.add.reduceat(weights.value[place], np.cumsum(size) - size) / size
            total += np.bincount(place, np.repeat(value / size, size), len(total))
        place = np.flatnonzero(total)
        yield pa.record_batch({"place": place, "value": total[place]})

    return run


def conjugate_gradients(
    apply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, ease: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """x with ``apply(x) = right``; ``ease`` roughly undoes ``apply``."""
    x, rest = np.zeros(len(right)), right.copy()
    eased = ease(rest)
    step, size = eased.copy(), rest @ eased
    least = TOLERANCE**2 * size
    for _ in range(MOST_STEPS):
        if size <= least:
            return x
        moved = apply(step)
        by = size / (step @ moved)
        x += by * step
        rest -= by * moved
        eased = ease(rest)
        step, size = eased + rest @ eased / size * step, rest @ eased
    raise RuntimeError(f"the joint fit has not settled after {MOST_STEPS} steps")


def fit_joint_weights(coerced: DataFrame, bias: DataFrame, penalty: float = 1.0, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """``component, project, token_id, n, value`` like ``fit_project_models``.

    ``bias`` holds that component's rows, which stay as they are. ``n`` counts a
    token's occurrences in the training lines; a token without any has no weight.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be above 0")
    spark = coerced.sparkSession
    ship_package(spark)
    projects = sorted(r.project for r in bias.select("project").collect())
    number = spark.createDataFrame([*enumerate(projects)], "number long, project string").join(bias.select("project", F.col("value").alias("bias")), "project")
    width = cfg.vocab_size + 1
    lines = with_token_ids(training_lines(coerced), cfg).filter(F.size("ids") > 0).join(F.broadcast(number), "project")
    key = F.transform("ids", lambda t: F.col("number") * width + t)
    lines = checkpointed(lines.select(key.alias("keys"), (F.col("storypoint") - F.col("bias")).alias("rest")))

    share = 1 / F.size("keys")
    found = lines.select(F.explode("keys").alias("key"), share.alias("share")).groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("share") ** 2).alias("own"))
    found = found.orderBy("key").toArrow()
    keys, n, own = (found.column(c).to_numpy() for c in ("key", "n", "own"))
    tokens, token = np.unique(keys % width, return_inverse=True)
    shared = spark.sparkContext.broadcast(keys)

    def sums(weights: np.ndarray | None) -> np.ndarray:
        sent = None if weights is None else spark.sparkContext.broadcast(weights)
        rows = lines.mapInArrow(_sums(shared, sent), "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
        out = np.zeros(len(keys))
        out[rows.column("place").to_numpy()] = rows.column("value").to_numpy()
        if sent is not None:
            sent.destroy()
        return out

    def by_token(values: np.ndarray) -> np.ndarray:
        return np.bincount(token, values, len(tokens))

    def both(values: np.ndarray) -> np.ndarray:
        """Shared sums, then those per project."""
        return np.append(by_token(values), values)

    def apply(x: np.ndarray) -> np.ndarray:
        base, delta = np.split(x, [len(tokens)])
        return both(sums(base[token] + delta)) + penalty * x

    # Exact if no line had two tokens: each token's shared weight and those of the
    # projects are solved together.
    kept = own / (own + penalty)
    alone = by_token(own) + penalty - by_token(own * kept)

    def ease(rest: np.ndarray) -> np.ndarray:
        base, delta = np.split(rest, [len(tokens)])
        base = (base - by_token(kept * delta)) / alone
        return np.append(base, (delta - own * base[token]) / (own + penalty))

    x = conjugate_gradients(apply, both(sums(None)), ease) if len(keys) else np.zeros(0)
    base, delta = np.split(x, [len(tokens)])
    weights = pa.table(
        {
            "component": ["base"] * len(base) + ["delta"] * len(delta),
            "project": pa.array([None] * len(base) + [projects[k] for k in keys // width], pa.string()),
            "token_id": np.append(tokens, keys % width).astype(np.int32),
            "n": np.append(by_token(n), n).astype(np.int64),
            "value": x,
        }
    )
    return bias.unionByName(spark.createDataFrame(weights))
