"""Ranking rows within groups without sorting a whole group in one task.

A window partitioned by the group key alone sends each group to one task; a
group holding a third of the data would then be sorted by one core. These
operators avoid that:

* ``first_n_per_group`` for a small ``n`` filters a ``row_number`` window, which
  Spark plans as a partial per-partition limit (``WindowGroupLimit``) before
  the shuffle, so at most ``n`` rows per group and input partition move.
* ``rank_within_groups`` ranks every row exactly. The order column is cut into
  fixed-width blocks; block sizes are counted with a partial aggregate, a
  running sum over the (small) block table gives each block's offset, and rows
  are numbered inside their block. No task holds more than one block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estimark.config import DEFAULT_SCALE

# Largest n for which the partial-limit plan is used (Spark's default
# threshold for inserting WindowGroupLimit).
PARTIAL_LIMIT_MAX_N = 1000


def first_n_per_group(
    df: DataFrame, group_cols: list[str], order_cols: list, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows with rank 1..n per group in ``order_cols`` order, rank attached.

    Above ``PARTIAL_LIMIT_MAX_N`` rows are ranked in blocks, if the first order
    column is given by name: it then holds whole numbers, ascending.
    """
    if n is not None and (n <= PARTIAL_LIMIT_MAX_N or not isinstance(order_cols[0], str)):
        w = Window.partitionBy(*group_cols).orderBy(*order_cols)
        return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)
    ranked = rank_within_groups(df, group_cols, order_cols[0], order_cols[1:], rank_col)
    return ranked if n is None else ranked.filter(F.col(rank_col) <= n)


def rank_within_groups(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    tiebreak_cols: list | None = None,
    rank_col: str = "rank",
    block_width: int | None = None,
) -> DataFrame:
    """Exact 1-based row number per group, ascending ``order_col`` (a whole
    number), ties broken by ``tiebreak_cols``."""
    width = block_width or DEFAULT_SCALE.rank_block_width
    tiebreak_cols = list(tiebreak_cols or [])
    blocked = df.withColumn("_block", F.floor(F.col(order_col) / F.lit(width)))
    sizes = blocked.groupBy(*group_cols, "_block").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*group_cols).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *group_cols, "_block", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    inner = Window.partitionBy(*group_cols, "_block").orderBy(order_col, *tiebreak_cols)
    numbered = blocked.withColumn("_inner", F.row_number().over(inner))
    return (
        numbered.join(offsets, [*group_cols, "_block"])
        .withColumn(rank_col, (F.col("_offset") + F.col("_inner")).cast("int"))
        .drop("_block", "_inner", "_offset")
    )
