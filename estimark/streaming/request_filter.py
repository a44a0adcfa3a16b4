"""Estimating each request once, with state that doesn't grow with the requests.

The written suggestions themselves say which requests are done. Looking every
arriving request up in them would read more with each batch, so a Bloom filter
goes first: a table of 64-bit words, in which each written request has set a few
bits of one word. A request whose bits aren't all set is new. Only the others are
looked up among the written ids, so a false hit costs time and never a request.

The filter has ``words`` rows at most, whatever number of requests it has seen.
At four requests a word, fewer than one new request in a hundred is looked up;
far beyond that most are, with the same results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estimark.config import ModelConfig
from estimark.operators.joins import small_side_join
from estimark.plans import default_model as DM
from estimark.session import new_output_dir
from estimark.sources.tables import Tables
from estimark.streaming.jobs import fitted_weights, read_stream, read_suggestions

WORDS = 1 << 22
BITS_PER_REQUEST = 4


def _word(request_id: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(request_id), F.lit(words))


def _bits(request_id: Column) -> Column:
    """The bits of its word that a request sets; two may be the same."""
    drawn, bits = F.xxhash64(request_id, F.lit("bits")), F.lit(0).cast("long")
    for k in range(BITS_PER_REQUEST):
        place = F.shiftright(drawn, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def with_requests(seen: DataFrame | None, requests: DataFrame, words: int = WORDS) -> DataFrame:
    """The filter ``seen`` (word, bits) with the bits of ``requests`` (request_id)."""
    own = requests.select(_word(F.col("request_id"), words).alias("word"), _bits(F.col("request_id")).alias("bits"))
    return (own if seen is None else own.unionByName(seen)).groupBy("word").agg(F.bit_or("bits").alias("bits"))


def perhaps_seen(seen: DataFrame, requests: DataFrame, words: int = WORDS) -> DataFrame:
    """Distinct ``request_id`` of ``requests`` whose bits are all set in ``seen``:
    every one that was added, and few others."""
    ids = requests.select("request_id").distinct()
    own = ids.select("request_id", _word(F.col("request_id"), words).alias("word"), _bits(F.col("request_id")).alias("own"))
    return own.join(seen, "word").filter(F.col("own").bitwiseAND(F.col("bits")) == F.col("own")).select("request_id")


class _FilterVersions:
    """The filter after each batch, in a folder of its own.

    A batch that is replayed starts again from the version before it. This run
    removes versions that it wrote itself once no replay can need them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.written = spark, folder, []
        self.path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.files = self.path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _at(self, batch_id: int) -> str:
        return os.path.join(self.folder, f"after-{batch_id}")

    def before(self, batch_id: int) -> DataFrame | None:
        if not self.files.exists(self.path(self.folder)):
            return None
        names = (f.getPath().getName() for f in self.files.listStatus(self.path(self.folder)))
        earlier = [n for n in (int(name.removeprefix("after-")) for name in names if name.startswith("after-")) if n < batch_id]
        return self.spark.read.schema("word long, bits long").parquet(self._at(max(earlier))) if earlier else None

    def write(self, seen: DataFrame, batch_id: int) -> None:
        seen.write.mode("overwrite").parquet(self._at(batch_id))
        for old in [n for n in self.written if n < batch_id - 1]:
            self.files.delete(self.path(self._at(old)), True)
            self.written.remove(old)
        self.written.append(batch_id)


def filtered_request_stream(
    spark: SparkSession,
    weights: DataFrame,
    requests_path: str,
    out_dir: str,
    cfg: ModelConfig = ModelConfig(),
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    words: int = WORDS,
):
    """Start the stream; returns the streaming query.

    Each request gets one suggestion in ``out_dir/suggestions``, however late it
    is sent again, also after a restart. ``words`` must stay the same for one
    ``out_dir``.
    """
    like = spark.read.parquet(requests_path)
    target = os.path.join(out_dir, "suggestions")
    versions = _FilterVersions(spark, os.path.join(out_dir, "_request_filter"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        kept = [batch.persist()]
        seen, fresh = versions.before(batch_id), batch
        if seen is not None:
            hits = perhaps_seen(seen, batch, words).persist()
            kept.append(hits)
            if n_hits := hits.count():
                same = F.col("_done").eqNullSafe(F.col("request_id"))
                written = spark.read.parquet(target).filter(F.col("batch_id") < batch_id).select(F.col("request_id").alias("_done"))
                done = small_side_join(written, hits, same, how="left_semi", known_rows=n_hits)
                fresh = small_side_join(batch, done, same, how="left_anti", known_rows=n_hits)
        here = os.path.join(target, f"batch_id={batch_id}")
        DM.estimate_requests(fresh, weights, cfg).write.mode("overwrite").parquet(here)
        versions.write(with_requests(seen, spark.read.parquet(here), words), batch_id)
        for rows in kept:
            rows.unpersist()

    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return (
        read_stream(spark, requests_path, like, max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "filtered_requests"))
        .trigger(**trigger)
        .start()
    )


def stream_requests_without_growing_state(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Estimate requests as they arrive, each exactly once, with a filter of fixed
    size in place of a list of all requests."""
    out = out_dir or new_output_dir(spark, "stream_requests_without_growing_state")
    weights = fitted_weights(spark, tables_dir, out)
    filtered_request_stream(spark, weights, Tables(spark, tables_dir).path("estimate_requests"), out).awaitTermination()
    return read_suggestions(spark, out)
