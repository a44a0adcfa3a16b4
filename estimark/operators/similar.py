"""Past issues with titles like a request's, as reference stories.

Titles are sets of words; their similarity is the share of all their words that
both have. Each set is filed under small groups of its words, the rarest first. A
group that many issues are expected to share gets one more word, so few issues
meet a request in any group, however many there are. Two sets are compared in one
group only: the rarest words that they have in common.

Where frequent words are all that two sets have in common, sets of one size are
equally similar, so the first few of each size suffice. Equal sets are compared
once, whatever number of issues or requests has them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estimark.functions.text import tokens
from estimark.operators.ranking import first_n_per_group
from estimark.session import checkpointed

# Issues that may be expected in a group of words, and the most words of a group.
GROUP_SIZE, GROUP_WORDS = 256, 4

# Keeps rounding from ruling out a set that is just similar enough.
TINY = 1e-9


def _words(title: str):
    return F.array_sort(F.array_distinct(tokens(title)))


def _dictionary(sets: DataFrame) -> DataFrame:
    """``project, word, id, bits, enough``: ids ascend from rare to frequent words.

    ``bits`` says how much a word narrows down the issues of its project; words
    with ``enough`` bits together leave about ``GROUP_SIZE`` of them. Both are whole
    numbers, so that sums don't depend on rounding."""
    words = sets.select("project", F.explode("words").alias("word")).groupBy("project", "word").agg(F.count(F.lit(1)).alias("n"))
    totals = sets.groupBy("project").agg(F.count(F.lit(1)).alias("total"))
    bits = {"bits": F.col("n"), "enough": F.lit(GROUP_SIZE)}
    columns = [F.floor(F.log2(F.col("total") / n) * 1024).cast("int").alias(name) for name, n in bits.items()]
    ordered = words.join(totals, "project").orderBy("n", "project", "word")
    return checkpointed(ordered.select("project", "word", F.monotonically_increasing_id().alias("id"), *columns))


def _numbered(sets: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``set, size, ids, bits, enough, marks`` of each set (set, project, words) with a known
    word. ``marks`` has one of 64 bits set for each word."""
    words = sets.select("set", "project", F.size("words").alias("size"), F.explode("words").alias("word"))
    known = F.array_sort(F.collect_list(F.struct("id", "bits"))).alias("known")
    marks = F.bit_or(F.expr("shiftleft(1L, int(id % 64))")).alias("marks")
    rows = words.join(dictionary, ["project", "word"]).groupBy("set", "size").agg(known, F.max("enough").alias("enough"), marks)
    return checkpointed(rows.select("set", "size", F.col("known.id").alias("ids"), F.col("known.bits").alias("bits"), "enough", "marks"))


def _groups(sets: DataFrame, min_similarity: float) -> DataFrame:
    """``set, size, ids, marks, group, depth, wide``: the groups of ``depth`` words under
    which a set is filed. ``wide`` groups are those that get more words; they are
    kept for sets so small that these words alone can make them similar."""
    # A similar set has this many of the words, so the first of them are among the rarest.
    needed = F.ceil(F.col("size") * min_similarity - TINY)
    rows = sets.withColumns({"at": F.lit(0), "chosen": F.array().cast("array<bigint>"), "sum": F.lit(0)})
    levels = []
    for depth in range(1, GROUP_WORDS + 1):
        last = F.least(F.size("ids"), F.size("ids") - needed + depth).cast("int")
        rows = rows.filter(F.col("at") < last).withColumn("at", F.explode(F.sequence(F.col("at") + 1, last)))
        rows = rows.withColumns({
            "chosen": F.concat("chosen", F.array(F.element_at("ids", F.col("at")))),
            "sum": F.col("sum") + F.element_at("bits", F.col("at")),
        })
        wide = (F.col("sum") < F.col("enough")) & F.lit(depth < GROUP_WORDS)
        level = rows.select("set", "size", "ids", "marks", F.xxhash64("chosen").alias("group"), F.lit(depth).alias("depth"), wide.alias("wide"))
        levels.append(level.filter(~F.col("wide") | (F.col("size") * min_similarity <= depth + TINY)))
        rows = rows.filter(wide)
    return reduce(DataFrame.unionByName, levels)


def _similar_sets(asked: DataFrame, past: DataFrame, k: int, min_similarity: float) -> DataFrame:
    """``set, past, similarity``: for each set of ``asked`` the ``k`` most similar of
    ``past``, ties to the smaller number."""
    filed = _groups(past, min_similarity).select(
        F.col("set").alias("past"), F.col("size").alias("past_size"), F.col("ids").alias("past_ids"), F.col("marks").alias("past_marks"), "group", "wide"
    )
    first = first_n_per_group(filed.filter("wide"), ["group", "past_size"], ["past"], k, "_place").drop("_place")
    filed = filed.filter("NOT wide").unionByName(first).drop("wide")
    both = F.array_intersect("ids", "past_ids")
    sizes = F.col("size") + F.col("past_size")
    needed = sizes * (min_similarity / (1 + min_similarity)) - TINY
    # A mark that only one set has stands for at least one word that the other lacks.
    at_most = F.expr("least(size(ids) - bit_count(marks & ~past_marks), size(past_ids) - bit_count(past_marks & ~marks))")
    pairs = (
        _groups(asked, min_similarity)
        .join(filed, "group")
        .filter(F.least("size", "past_size") >= F.greatest("size", "past_size") * min_similarity - TINY)
        .filter(at_most >= needed)
        .filter(F.size(both) >= needed)
        # Each pair counts in the group of its rarest common words only.
        .filter((F.xxhash64(F.slice(both, F.lit(1), F.col("depth"))) == F.col("group")) & (~F.col("wide") | (F.size(both) == F.col("depth"))))
        .select("set", "past", (F.size(both) / (sizes - F.size(both))).alias("similarity"))
        .filter(F.col("similarity") >= min_similarity)
    )
    return first_n_per_group(pairs, ["set"], [F.desc("similarity"), F.asc("past")], k).drop("rank")


def similar_past_issues(requests: DataFrame, issues: DataFrame, k: int = 5, min_similarity: float = 0.3) -> DataFrame:
    """``request_id, rank, file_name, line_no, similarity, storypoint``: the
    ``k`` issues of its project most similar to each request.

    ``requests`` has (request_id, project, title), one row per id; ``issues`` has
    (project, file_name, line_no, title, storypoint). Ties go to the smaller
    line number, then file name. A request without words, or with no issue of at
    least ``min_similarity`` (above 0), has no row.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    asked = checkpointed(requests.select("request_id", "project", _words("title").alias("words")).filter("project IS NOT NULL AND size(words) > 0"))
    asked_sets = checkpointed(asked.select("project", "words").distinct().withColumn("set", F.monotonically_increasing_id()))

    past = issues.select("project", _words("title").alias("words"), "line_no", "file_name", "storypoint").filter("project IS NOT NULL AND size(words) > 0")
    # Issues with equal words are equally similar, so the first k of them suffice.
    past = first_n_per_group(past, ["project", "words"], ["line_no", "file_name"], k, "place")
    lines = F.array_sort(F.collect_list(F.struct("place", "line_no", "file_name", "storypoint"))).alias("lines")
    past_sets = past.groupBy("project", "words").agg(lines).orderBy(F.expr("lines[0].line_no"), F.expr("lines[0].file_name"))
    # Sets are numbered in the order of their first lines, which settles ties.
    past_sets = checkpointed(past_sets.withColumn("set", F.monotonically_increasing_id()))

    dictionary = _dictionary(past_sets)
    best = _similar_sets(_numbered(asked_sets, dictionary), _numbered(past_sets, dictionary), k, min_similarity)
    found = best.join(past_sets.select(F.col("set").alias("past"), "lines"), "past").select("set", "similarity", F.explode("lines").alias("line"))
    found = found.select("set", "similarity", "line.line_no", "line.file_name", "line.storypoint")
    found = first_n_per_group(found, ["set"], [F.desc("similarity"), F.asc("line_no"), F.asc("file_name")], k)
    return asked.join(asked_sets, ["project", "words"]).join(found, "set").select("request_id", "rank", "file_name", "line_no", "similarity", "storypoint")
