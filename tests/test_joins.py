from pyspark.sql import functions as F

from estimark.operators.joins import perhaps_among


def test_rows_without_a_match_stay_out_of_a_join(spark):
    rows = spark.range(100_000).select(F.col("id").cast("string").alias("name"), "id")
    keys = rows.filter("id % 100 = 0").select("name")
    kept = {r.id for r in perhaps_among(rows, keys, "name", words=1 << 10).collect()}
    assert {i for i in range(100_000) if i % 100 == 0} <= kept
    assert len(kept) < 4_000
    # A table too small for its keys lets more rows pass, and still loses none.
    assert {r.id for r in perhaps_among(rows, rows, "name", words=2).collect()} == set(range(100_000))
