"""Error metrics over evidence rows (``project, y_true, y_pred, abs_error``).

Means, counts and shares are partial aggregates: each task folds its rows
before the shuffle, so a project holding a third of all rows costs no more
than any other. The exact median (``exact_median``) avoids holding a group's
values in one task; see its docstring.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estimark.operators.guards import require_number
from estimark.operators.joins import small_side_join
from estimark.session import checkpointed

# Relative rank accuracy of the approximate percentile sketches: ranks are
# off by at most n / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000


def checked(evidence: DataFrame) -> DataFrame:
    """Evidence whose label, score and error are all numbers, else a failure."""
    label = F.concat(F.lit("project "), F.coalesce(F.col("project"), F.lit("?")))
    return evidence.withColumns(
        {
            "y_true": require_number(F.col("y_true"), label),
            "y_pred": require_number(F.col("y_pred"), label),
            "abs_error": require_number(F.col("abs_error"), label),
        }
    )


def mae_per_project(evidence: DataFrame) -> DataFrame:
    """``project, test_size, mae``: rows and unweighted mean absolute error."""
    return (
        checked(evidence)
        .groupBy("project")
        .agg(F.count(F.lit(1)).alias("test_size"), F.avg("abs_error").alias("mae"))
        .orderBy("project")
    )


def rmse_per_project(evidence: DataFrame) -> DataFrame:
    """``project, n, rmse``: square root of the mean squared error."""
    return (
        checked(evidence)
        .groupBy("project")
        .agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.col("abs_error") * F.col("abs_error"))).alias("rmse"))
        .orderBy("project")
    )


def accuracy_within(evidence: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """``project, n, n_within, accuracy``: share of rows with error <= tol."""
    within = (F.col("abs_error") <= F.lit(float(tolerance))).cast("long")
    return (
        checked(evidence)
        .groupBy("project")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(within).alias("n_within"))
        .withColumn("accuracy", F.col("n_within") / F.col("n"))
        .orderBy("project")
    )


# Distinct values of one group that a single task may put in order.
MAX_BAND_ROWS = 1_000_000
# Equal parts into which a wider band is cut.
BAND_PARTS = 4096


def values_at_ranks(
    df: DataFrame,
    keys: list[str],
    value_col: str,
    ranks: Callable[[Column], Column],
    max_band_rows: int = MAX_BAND_ROWS,
) -> DataFrame:
    """``keys, _which, _v``: the values of ``value_col`` at some ranks of each
    group. ``ranks`` turns a group's size into an array of ranks from 1;
    ``_which`` counts that array's places from 0.

    Values are counted first, so a value costs one row however often it occurs.
    Where a group has more than ``max_band_rows`` distinct values, their range is
    cut into equal parts, and the counts of the parts tell which one holds the
    wanted rank; that part is cut again until it is small enough. The values
    left are ranked by running counts.
    """
    data = df.select(*keys, F.col(value_col).alias("_v"))
    counts = checkpointed(data.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")))
    # One row for each wanted rank: ``_k`` counts within the band.
    state = counts.groupBy(*keys).agg(
        F.sum("_c").alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.count(F.lit(1)).alias("_m")
    ).select(*keys, F.posexplode(ranks(F.col("_n"))).alias("_which", "_k"), "_lo", "_hi", "_m")
    state = checkpointed(state)
    each = [*keys, "_which"]
    while True:
        band = small_side_join(counts, state, keys).filter("_v BETWEEN _lo AND _hi")
        if state.filter((F.col("_m") > max_band_rows) & (F.col("_lo") < F.col("_hi"))).isEmpty():
            break
        # Halves keep the width finite for any pair of values.
        share = (F.col("_v") / 2 - F.col("_lo") / 2) / (F.col("_hi") / 2 - F.col("_lo") / 2)
        part = F.when(F.col("_lo") < F.col("_hi"), F.least(F.floor(share * BAND_PARTS), F.lit(BAND_PARTS - 1))).otherwise(0)
        parts = band.groupBy(*each, "_k", part.alias("_part")).agg(
            F.sum("_c").alias("_in"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.count(F.lit(1)).alias("_m")
        )
        upto = F.sum("_in").over(Window.partitionBy(*each).orderBy("_part"))
        state = checkpointed(
            parts.withColumn("_upto", upto)
            .filter("_upto >= _k AND _upto - _in < _k")
            .select(*each, (F.col("_k") - F.col("_upto") + F.col("_in")).alias("_k"), "_lo", "_hi", "_m")
        )
    upto = F.sum("_c").over(Window.partitionBy(*each).orderBy("_v"))
    return band.withColumn("_upto", upto).filter("_upto >= _k AND _upto - _c < _k").select(*each, "_v")


def exact_median(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    out_col: str = "median",
    max_band_rows: int = MAX_BAND_ROWS,
) -> DataFrame:
    """Exact median of ``value_col`` per group: the middle value for odd n,
    the mean of the two middle values for even n."""
    keys = list(group_cols) or ["_all"]
    data = df if group_cols else df.withColumn("_all", F.lit(0))
    found = values_at_ranks(data, keys, value_col, lambda n: F.array(F.floor((n + 1) / 2), F.floor(n / 2) + 1), max_band_rows)
    picked = found.groupBy(*keys).agg(F.avg("_v").alias(out_col))
    return picked if group_cols else picked.drop("_all")


def mdae_per_project(evidence: DataFrame) -> DataFrame:
    """``project, n, mdae``: exact median absolute error per project."""
    ev = checked(evidence)
    n = ev.groupBy("project").agg(F.count(F.lit(1)).alias("n"))
    med = exact_median(ev, ["project"], "abs_error", "mdae")
    return n.join(med, "project").orderBy("project")


def approx_mdae_per_project(evidence: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """``project, n, approx_mdae``: one of the project's errors whose rank is
    within n / accuracy of the middle rank."""
    return (
        checked(evidence)
        .groupBy("project")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("abs_error", F.lit(0.5), accuracy).alias("approx_mdae"),
        )
        .orderBy("project")
    )


def approx_error_quantiles(evidence: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """``project, n, p50, p90, p99`` from one mergeable sketch per project."""
    q = F.percentile_approx("abs_error", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    return (
        checked(evidence)
        .groupBy("project")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("project", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
        .orderBy("project")
    )


def error_metrics_per_project(evidence: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """``project, test_size, mae, rmse, mdae, accuracy`` in one table.

    Counts, sums and squares come from one partial aggregate; only the
    median needs its own pass.
    """
    ev = checked(evidence)
    base = ev.groupBy("project").agg(
        F.count(F.lit(1)).alias("test_size"),
        F.avg("abs_error").alias("mae"),
        F.sqrt(F.avg(F.col("abs_error") * F.col("abs_error"))).alias("rmse"),
        F.avg((F.col("abs_error") <= F.lit(float(tolerance))).cast("double")).alias("accuracy"),
    )
    med = exact_median(ev, ["project"], "abs_error", "mdae")
    return base.join(med, "project").select("project", "test_size", "mae", "rmse", "mdae", "accuracy").orderBy(
        "project"
    )


def overall_error_metrics(evidence: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """One row of pooled metrics plus the unweighted mean of project MAEs."""
    ev = checked(evidence).withColumn("_all", F.lit(0))
    pooled = ev.groupBy("_all").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("abs_error").alias("mae"),
        F.sqrt(F.avg(F.col("abs_error") * F.col("abs_error"))).alias("rmse"),
        F.sum((F.col("abs_error") <= F.lit(float(tolerance))).cast("long")).alias("n_within_1"),
    )
    mean_project = (
        ev.groupBy("_all", "project")
        .agg(F.avg("abs_error").alias("_m"))
        .groupBy("_all")
        .agg(F.avg("_m").alias("mean_project_mae"))
    )
    med = exact_median(ev, ["_all"], "abs_error", "mdae")
    return (
        pooled.join(med, "_all")
        .join(mean_project, "_all")
        .select(
            "n",
            "mae",
            "rmse",
            "mdae",
            "n_within_1",
            (F.col("n_within_1") / F.col("n")).alias("accuracy_within_1"),
            "mean_project_mae",
        )
    )


def error_by_true_points(evidence: DataFrame) -> DataFrame:
    """``project, y_true, n, mae, mean_error`` per project and true value."""
    ev = checked(evidence)
    return (
        ev.groupBy("project", "y_true")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("abs_error").alias("mae"),
            F.avg(F.col("y_pred") - F.col("y_true")).alias("mean_error"),
        )
        .orderBy("project", "y_true")
    )
