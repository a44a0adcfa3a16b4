"""Mixing sources to target weights by hash thresholds.

Each document has a fixed hash. A source is cut down to its target by keeping
the documents whose hash is below a threshold, so nothing is sorted and a rerun
keeps the same documents. The threshold comes from histograms: sizes are summed
by source and leading hash bits, the bucket in which the target is reached is
found from running totals, and only that bucket is split by the next bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estimark.llm.words import WORD
from estimark.operators.joins import small_side_join
from estimark.session import checkpointed

LEVELS, BITS = 3, 12


def word_count(text: str | Column) -> Column:
    """Words of a text, 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_key(source: str | Column = "source") -> Column:
    """A join key for sources that keeps null apart from every name."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def hash_place(doc_id: str | Column = "doc_id") -> Column:
    """A document's place in hash order: a whole number of LEVELS * BITS bits."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit("mixing")), 64 - LEVELS * BITS)


def numbered(df: DataFrame, *order) -> DataFrame:
    """``df`` with ``number`` from 0 in the given order, sorted over all tasks."""
    rows = checkpointed(df.sort(*order).withColumn("_id", F.monotonically_increasing_id()))
    parts = rows.groupBy(F.shiftright("_id", 33).alias("_part")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return (
        rows.withColumn("_part", F.shiftright("_id", 33))
        .join(offsets, "_part")
        .withColumn("number", F.col("_before") + F.col("_id").bitwiseAND((1 << 33) - 1))
        .drop("_part", "_id", "_before")
    )


def share_budget(sources: DataFrame, budget: float, most: float) -> DataFrame:
    """``sources`` (key, source_size, weight) with ``target``.

    The budget is shared by weight. A source whose share is above ``most`` times
    its size gets just that, and the others share the excess, until none is
    above. Each turn is one small aggregate over the sources.
    """
    limit, held = F.col("source_size") * F.lit(float(most)), F.lit(False)
    share = 0.0
    while True:
        sums = sources.agg(
            F.sum(F.when(held, limit)).alias("given"),
            F.sum(F.when(~held, F.col("weight"))).alias("weight"),
            F.count(F.when(held, True)).alias("n"),
        ).first()
        if not sums["weight"]:
            return sources.withColumn("target", limit)
        share = max(share, (budget - (sums["given"] or 0.0)) / sums["weight"])
        above = F.col("weight") * F.lit(share) > limit
        if sources.filter(above).count() == sums["n"]:
            return sources.withColumn("target", F.when(above, limit).otherwise(F.col("weight") * F.lit(share)))
        held = above


def mixing_plan(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """(key, source_size, target, passes, below) for each source of ``targets``.

    A document of the source is taken ``passes`` times, and once more if its
    ``hash_place`` is under ``below``. ``sized`` has (key, place, size).
    """
    plan = targets.withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    state = checkpointed(
        plan.select("key", F.lit(0).cast("long").alias("prefix"), (F.col("target") - F.col("passes") * F.col("source_size")).alias("left"))
    )
    for level in range(1, LEVELS + 1):
        width = BITS * (LEVELS - level)
        rows = small_side_join(sized, state, "key").filter(F.shiftright("place", width + BITS) == F.col("prefix"))
        buckets = rows.groupBy("key", F.shiftright("place", width).alias("bucket")).agg(F.sum("size").alias("inside"), F.first("left").alias("left"))
        upto = F.sum("inside").over(Window.partitionBy("key").orderBy("bucket"))
        state = checkpointed(
            buckets.withColumn("upto", upto)
            .filter("upto > left AND upto - inside <= left")
            .select("key", F.col("bucket").alias("prefix"), (F.col("left") - F.col("upto") + F.col("inside")).alias("left"), "inside")
        )
    # The last bucket is taken whole if that comes nearer to the target.
    below = state.select("key", (F.col("prefix") + (F.col("inside") < 2 * F.col("left")).cast("long")).alias("below"))
    return plan.join(below, "key", "left").select(
        "key", "source_size", "target", F.col("passes").cast("long").alias("passes"), F.coalesce("below", F.lit(0)).alias("below")
    )


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", source_key().alias("key"), hash_place().alias("place"), word_count("text").alias("size"))


def _plan(sized: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    totals = sized.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    sources = checkpointed(numbered(totals, F.asc_nulls_last("source")).select("key", "source_size", turn.alias("weight")))
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    return checkpointed(mixing_plan(sized, share_budget(sources, share * words, most)))


def _copies() -> Column:
    return F.col("passes") + (F.col("place") < F.col("below")).cast("long")


def mixing_report(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """(doc_id, size, source_size, target, copies, taken) for every document.

    ``docs`` has (doc_id, source, text); a size is a number of words. Sources in
    code point order, null last, take the ``weights`` in turn and share
    ``share`` times all words; no source gets over ``most`` times its own. The
    document is to be taken ``copies`` times, which makes ``taken`` words.
    Documents without id or with the same id share one hash and are kept or left
    together. Empty documents count 0 words.
    """
    sized = checkpointed(_sized(docs))
    rows = small_side_join(sized, _plan(sized, weights, share, most), "key").withColumn("copies", _copies())
    return rows.select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The documents that the mix takes, all columns kept, with ``copies``: how
    often to use each. The rules are those of ``mixing_report``. Texts stay where
    they are; only the sources' thresholds travel."""
    sized = checkpointed(_sized(docs))
    plan = _plan(sized, weights, share, most).select(F.col("key").alias("_key"), "passes", "below")
    own = [c for c in docs.columns if c != "copies"]
    keyed = docs.select(F.struct(*own).alias("_doc"), source_key().alias("_key"), hash_place().alias("place"))
    return small_side_join(keyed, plan, "_key").select("_doc.*", _copies().alias("copies")).filter("copies > 0")
