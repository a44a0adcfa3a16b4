"""Supplied models load an adapter only where its rows are. Rows and models are
made up for the test."""

import collections
import os
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from estimark.operators.scoring import SuppliedModel, place_by_adapter, score_batches

ADAPTERS = 60


@pytest.fixture(scope="module")
def encoded(spark):
    """Adapter 0 has half of all rows."""
    adapter = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % ADAPTERS)
    return spark.range(0, 24_000, 1, 12).select(
        F.col("id").alias("row"),
        F.lit("base").alias("base_model_id"),
        adapter.cast("string").alias("adapter_id"),
        F.array(F.col("id").cast("int")).alias("input_ids"),
        F.array(F.lit(1)).alias("attention_mask"),
    )


def test_each_adapter_loads_once_per_partition_that_holds_it(spark, encoded, tmp_path):
    folder = str(tmp_path)

    def attach(base, adapter_id):
        open(os.path.join(folder, f"{adapter_id}-{uuid.uuid4().hex}"), "w").close()
        return lambda ids, mask: ids[:, 0] + int(adapter_id) / 100

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")  # many batches per task
    try:
        scored = score_batches(encoded, SuppliedModel(lambda name: name, attach), ["row"]).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = np.array([r + (0 if r % 2 == 0 else r % ADAPTERS) / 100 for r in range(24_000)])
    assert np.allclose(np.array([s for _, s in sorted((r.row, r.y_pred) for r in scored)]), want)

    placed = place_by_adapter(encoded, ["row"]).withColumn("part", F.spark_partition_id())
    held = {r.adapter_id: r.n for r in placed.groupBy("adapter_id").agg(F.countDistinct("part").alias("n")).collect()}
    loads = collections.Counter(name.partition("-")[0] for name in os.listdir(folder))
    assert all(loads[a] <= held[a] for a in held)
    assert held["0"] >= 4 and max(n for a, n in held.items() if a != "0") <= 2
    sizes = [r["count"] for r in placed.groupBy("part").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 1.2 * min(sizes)


def test_rows_without_a_model_and_without_rows(spark, encoded):
    rows = encoded.limit(20).withColumn("adapter_id", F.when(F.col("row") % 3 > 0, F.col("adapter_id")))
    got = score_batches(rows, lambda base, adapter: lambda ids, mask: ids[:, 0] * 0.0, ["row", "adapter_id"]).collect()
    assert {r.row: r.y_pred for r in got} == {r.row: None if r.adapter_id is None else 0.0 for r in rows.collect()}
    assert score_batches(rows.limit(0), lambda base, adapter: None, ["row"]).count() == 0


def test_rows_of_one_adapter_stay_in_place(encoded):
    one = encoded.filter("adapter_id = '0'")
    assert place_by_adapter(one, ["row"]) is one
