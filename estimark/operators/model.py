"""The default estimator: a per-project bias plus shared and per-project
token weights, fitted and applied with joins and aggregates.

Fit (training lines only; r = label - bias[p]):

* ``bias[p]``      - mean label of project p's training lines;
* ``base[t]``      - sum of r over all occurrences of token t / (n_t + lambda);
* ``delta[p, t]``  - sum of (r - base[t]) over t's occurrences in p / (n_pt + lambda).

Predict: ``bias[p] + mean over the text's tokens of (base[t] + delta[p, t])``,
a missing weight counting 0 and a text without tokens getting ``bias[p]``.

The fit reads the training lines once: one partial aggregate by (project,
token) carries everything the three weight tables need, because
``sum r = sum label - n * bias`` and ``sum (r - base) = sum r - n * base``.
The weight tables are small: ``base`` has at most V rows, ``delta`` at most
V rows per project and ``bias`` one per project.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estimark.config import ModelConfig
from estimark.functions.text import compose_eval_text, is_train_mark, is_usable_label, token_ids
from estimark.operators.joins import small_side_join
from estimark.session import checkpointed

WEIGHT_COLUMNS = ("component", "project", "token_id", "n", "value")


def training_lines(coerced: DataFrame) -> DataFrame:
    """Lines marked 'train' (trimmed, any case) with a usable label."""
    return coerced.filter(is_train_mark("split_mark") & is_usable_label("storypoint"))


def with_token_ids(coerced: DataFrame, cfg: ModelConfig, text_col: str | None = None) -> DataFrame:
    """Adds ``ids``: the first ``max_len`` token ids of the evaluation text."""
    text = F.col(text_col) if text_col else compose_eval_text("title", "description", cfg.use_description)
    return coerced.withColumn("ids", token_ids(text, cfg.vocab_size, cfg.max_len))


def token_statistics(coerced: DataFrame, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """One pass over the training lines: per (project, token) occurrence
    counts and label sums, and per project line counts and label sums (on
    the rows with a null token or at position 0).

    Validation and test lines are filtered out before anything is computed,
    so their labels never reach the weights. The shrinkage is not used here,
    so one set of statistics serves any number of shrinkage values.
    """
    train = with_token_ids(training_lines(coerced), cfg).select("project", F.col("storypoint").alias("y"), "ids")
    occ = train.select("project", "y", F.posexplode_outer("ids").alias("pos", "token_id"))
    line_start = F.col("pos").isNull() | (F.col("pos") == 0)
    return occ.groupBy("project", "token_id").agg(
        F.count("token_id").alias("n_occ"),
        F.sum(F.when(F.col("token_id").isNotNull(), F.col("y"))).alias("sum_y_occ"),
        F.sum(line_start.cast("long")).alias("n_lines"),
        F.sum(F.when(line_start, F.col("y"))).alias("sum_y_lines"),
    )


def weights_from_statistics(stats: DataFrame, shrinkage: float) -> DataFrame:
    """Weight tables ``component, project, token_id, n, value`` from
    ``token_statistics`` (see the module docstring for the formulas)."""
    lam = float(shrinkage)
    bias = stats.groupBy("project").agg(
        F.sum("n_lines").alias("n"), (F.sum("sum_y_lines") / F.sum("n_lines")).alias("bias")
    )
    # One bias row per project (one project per export file).
    tok = (
        stats.filter(F.col("token_id").isNotNull())
        .join(F.broadcast(bias.select("project", "bias")), "project")
        .withColumn("sum_r", F.col("sum_y_occ") - F.col("n_occ") * F.col("bias"))
    )
    base = tok.groupBy("token_id").agg(
        F.sum("n_occ").alias("n"), (F.sum("sum_r") / (F.sum("n_occ") + F.lit(lam))).alias("base")
    )
    # base has at most V rows: a proven bound, so it is broadcast.
    delta = tok.join(F.broadcast(base.select("token_id", "base")), "token_id").select(
        "project",
        "token_id",
        F.col("n_occ").alias("n"),
        ((F.col("sum_r") - F.col("n_occ") * F.col("base")) / (F.col("n_occ") + F.lit(lam))).alias("value"),
    )
    return (
        bias.select(
            F.lit("bias").alias("component"),
            "project",
            F.lit(None).cast("int").alias("token_id"),
            F.col("n").cast("long").alias("n"),
            F.col("bias").alias("value"),
        )
        .unionByName(
            base.select(
                F.lit("base").alias("component"),
                F.lit(None).cast("string").alias("project"),
                "token_id",
                F.col("n").cast("long").alias("n"),
                F.col("base").alias("value"),
            )
        )
        .unionByName(
            delta.select(F.lit("delta").alias("component"), "project", "token_id", F.col("n").cast("long"), "value")
        )
    )


def fit_project_models(coerced: DataFrame, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Weights ``component, project, token_id, n, value`` from training lines.

    ``coerced`` holds project, title, description (as ``coerce_issue_fields``),
    storypoint and split_mark.
    """
    return weights_from_statistics(checkpointed(token_statistics(coerced, cfg)), cfg.shrinkage)


def score_ids(
    rows: DataFrame, weights: DataFrame, key_cols: list[str], vocab_size: int, weight_keys: list[str] | None = None
) -> DataFrame:
    """Predict every row of ``rows`` (key columns, ``project``, ``ids``).

    Returns ``key_cols + weight_keys + [project, y_pred]``. Tokens are
    exploded and looked up with joins: ``base`` (at most ``vocab_size`` rows
    per weight key) is broadcast; the per-project ``delta`` table is
    broadcast only after a size check. Rows of one text sit in one
    partition, so the per-text mean is folded before the shuffle. A project
    without a bias gets a null prediction.

    ``weight_keys`` name extra columns that both ``rows`` and ``weights``
    carry (e.g. a shrinkage value), so several weight sets score in one plan.
    """
    wk = list(weight_keys or [])
    base = weights.filter(F.col("component") == "base").select(*wk, "token_id", F.col("value").alias("_base"))
    delta = weights.filter(F.col("component") == "delta").select(
        *wk, "project", "token_id", F.col("value").alias("_delta")
    )
    bias = weights.filter(F.col("component") == "bias").select(*wk, "project", F.col("value").alias("_bias"))
    occ = rows.select(*key_cols, *wk, "project", F.explode_outer("ids").alias("token_id"))
    occ = occ.join(F.broadcast(base), [*wk, "token_id"], "left")
    occ = small_side_join(occ, delta, [*wk, "project", "token_id"], how="left")
    per_text = occ.groupBy(*key_cols, *wk, "project").agg(
        F.sum(F.coalesce("_base", F.lit(0.0)) + F.coalesce("_delta", F.lit(0.0))).alias("_s"),
        F.count("token_id").alias("_k"),
    )
    scored = small_side_join(per_text, bias, [*wk, "project"], how="left")
    mean_weight = F.when(F.col("_k") > 0, F.col("_s") / F.col("_k")).otherwise(F.lit(0.0))
    return scored.select(*key_cols, *wk, "project", (F.col("_bias") + mean_weight).alias("y_pred"))
