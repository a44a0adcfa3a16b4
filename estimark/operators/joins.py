"""Joins against a side of limited size, which is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estimark.config import DEFAULT_SCALE


def small_side_join(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int | None = None,
    known_rows: int | None = None,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it is small.

    The row count of ``small`` is either known by construction
    (``known_rows``) or measured with one count. Above ``max_rows`` the join
    is left to the planner (a shuffle join, with AQE re-planning at run
    time), so a side that grows with the data never has to fit in memory.
    """
    limit = DEFAULT_SCALE.broadcast_max_rows if max_rows is None else max_rows
    rows = known_rows if known_rows is not None else small.count()
    right = F.broadcast(small) if rows <= limit else small
    return big.join(right, on=on, how=how)


def perhaps_among(rows: DataFrame, keys: DataFrame, key: str, words: int = 1 << 22) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``keys``, and few others.

    Put before a join that few rows survive, so that the others aren't moved. Each
    key sets one bit in a table of at most ``words`` 64-bit words, which is broadcast.
    The more keys there are, the more other rows pass; no match is ever lost.
    """
    drawn = F.xxhash64(key)
    word = F.pmod(drawn, F.lit(words))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(drawn, 40).bitwiseAND(F.lit(63)).cast("int"))
    table = keys.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    marked = rows.withColumn("_word", word).join(F.broadcast(table), "_word")
    return marked.filter(F.col("_bits").bitwiseAND(bit) != 0).select(*rows.columns)
