"""Turning raw scores into the story point suggestions shown to a user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estimark.functions.numeric import clamp_nonnegative, format_fixed, round_to_half


def suggest_estimates(scored: DataFrame, raw_col: str = "raw", clamp: bool = True, round_half: bool = True) -> DataFrame:
    """Adds ``final``, ``raw_text`` and ``final_text``.

    ``final`` is the raw score, clamped at zero and then rounded to half
    points, each step optional. Text forms: raw with three decimals; final
    with one decimal when rounded, else three.
    """
    final = F.col(raw_col)
    if clamp:
        final = clamp_nonnegative(final)
    if round_half:
        final = round_to_half(final)
    return (
        scored.withColumn("final", final)
        .withColumn("raw_text", format_fixed(raw_col, 3))
        .withColumn("final_text", format_fixed("final", 1 if round_half else 3))
    )


def suggestion_error_metrics(evidence: DataFrame) -> DataFrame:
    """Per project: raw-score MAE next to the MAE of the shown suggestion
    (clamped, rounded) and the share of exactly right suggestions."""
    final = round_to_half(clamp_nonnegative("y_pred"))
    return (
        evidence.withColumn("_final", final)
        .groupBy("project")
        .agg(
            F.count(F.lit(1)).alias("test_size"),
            F.avg("abs_error").alias("mae_raw"),
            F.avg(F.abs(F.col("y_true") - F.col("_final"))).alias("mae_suggested"),
            F.avg((F.col("_final") == F.col("y_true")).cast("double")).alias("exact_share"),
        )
        .orderBy("project")
    )


def suggestion_calibration(evidence: DataFrame) -> DataFrame:
    """Per project and shown suggestion (clamped, rounded to half points):
    ``n`` issues, their ``mean_true`` points, ``mean_error`` (suggestion minus
    truth, positive when suggestions run high) and ``mae``."""
    final = round_to_half(clamp_nonnegative("y_pred"))
    return (
        evidence.withColumn("suggested", final)
        .groupBy("project", "suggested")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("y_true").alias("mean_true"),
            F.avg(F.col("suggested") - F.col("y_true")).alias("mean_error"),
            F.avg(F.abs(F.col("suggested") - F.col("y_true"))).alias("mae"),
        )
        .orderBy("project", "suggested")
    )
