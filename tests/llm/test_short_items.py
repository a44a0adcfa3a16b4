"""Short benchmark items with replaced words. All texts are made up for the tests."""

import itertools
import math

from estimark.llm.decontamination import benchmark_overlaps


def test_every_allowed_change_in_short_items_is_found(spark):
    items, rows, want = [], [], set()
    for n in range(5, 14):
        item = [f"i{n}w{k}" for k in range(n)]
        items.append((n, " ".join(item)))
        allowed = n - math.ceil(0.8 * n)
        for changed in (c for many in range(allowed + 2) for c in itertools.combinations(range(n), many)):
            text = ["other" if k in changed else w for k, w in enumerate(item)]
            rows.append((len(rows), " ".join(["before", *text, "after"])))
            if n > 5 and len(changed) <= allowed:
                want.add((rows[-1][0], n))
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    found = benchmark_overlaps(docs, spark.createDataFrame(items, "item_id LONG, text STRING"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want
    only_tiny = spark.createDataFrame([(1, "one two")], "item_id LONG, text STRING")
    assert benchmark_overlaps(docs, only_tiny).count() == 0
