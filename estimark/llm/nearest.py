"""Exact top-k search by inner product over Voronoi groups.

Some rows serve as pivots, and each row joins the group of its nearest pivot. A
group's summary is its pivot and radius. As the pivots are rows themselves, a
query's k-th best pivot bounds its k-th best score from below; a group whose
best possible score, query·pivot + |query|·radius, is under that can't matter to
the query. Queries go only to the other groups, where each is solved on its own,
in blocks, so that no task holds a whole group or all queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estimark.session import checkpointed, ship_package

PIVOTS = 256
BLOCK_ROWS = 4096


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists as rows of a matrix; shorter ones are filled up with 0."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    many = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), dtype=np.int64)
    row = np.repeat(np.arange(len(column)), many)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)] = column.flatten().to_numpy()
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; floating point serves while it is exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    return np.rint(a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if largest < 2**52 else a @ b.T


def _best(queries: pa.Table, data: pa.Table, k: int, width: int) -> pa.Table:
    """Each query's k best rows of one block, ties to the smaller vec_id."""
    data = data.sort_by("vec_id")
    ids, asking = data.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
    rows: list[np.ndarray] = []
    if len(ids) and len(asking):
        points = _matrix(data.column("vector"), width)
        for begin in range(0, len(asking), 512):
            own = asking[begin : begin + 512]
            scores = _products(_matrix(queries.column("vector").slice(begin, 512), width), points)
            other = ids[None, :] != own[:, None]
            for i in range(len(own)):
                at, score = np.flatnonzero(other[i]), scores[i]
                if len(at) > k:
                    least = np.partition(score[at], len(at) - k)[len(at) - k]
                    at = at[score[at] >= least]
                at = at[np.argsort(-score[at], kind="stable")][:k]
                rows.append(np.stack([np.full(len(at), own[i]), ids[at], score[at]], axis=1))
    out = np.concatenate(rows) if rows else np.zeros((0, 3), dtype=np.int64)
    return pa.table({name: out[:, n] for n, name in enumerate(("query_id", "vec_id", "score"))})


def top_k_products(vectors: DataFrame, is_query, k: int = 5, pivots: int = PIVOTS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of largest inner product
    for each row that satisfies ``is_query``, its own id left out.

    ``vectors`` has (vec_id, vector), whole numbers. Rows that are null or hold
    null take no part; of vectors of different lengths the shorter is filled up
    with 0. Fewer rows than ``k`` give as many results.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    valid = F.expr("vec_id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).filter(valid)
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).toArrow()
    if not chosen.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivot_ids, centres = chosen.column("vec_id").to_numpy(), _matrix(chosen.column("vector"), width).astype(np.float64)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("vector"), width).astype(np.float64)
            squares = (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)
            near = squares.argmin(1)
            far = np.sqrt(((points - centres[near]) ** 2).sum(1))
            yield pa.record_batch([*batch.columns, pa.array(near.astype(np.int32)), pa.array(far)], names=["vec_id", "vector", "cell", "far"])

    cells = checkpointed(rows.mapInArrow(assign, "vec_id long, vector array<long>, cell int, far double"))
    summary = cells.groupBy("cell").agg(F.max("far").alias("radius"), F.count("*").alias("n")).toPandas()
    radius = np.full(len(centres), -np.inf)
    radius[summary["cell"]] = summary["radius"]

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, ids = _matrix(batch.column("vector"), width).astype(np.float64), batch.column("vec_id").to_numpy()
            scores = points @ centres.T
            known = np.where(pivot_ids == ids[:, None], -np.inf, scores)
            least = np.sort(known, axis=1)[:, -k] if len(centres) >= k else np.full(len(ids), -np.inf)
            most = scores + np.sqrt((points**2).sum(1))[:, None] * radius
            # Rounding must not drop a group that just reaches the bound.
            row, cell = np.nonzero(most + 1e-6 * (np.abs(most) + 1) >= least[:, None])
            yield batch.select(["vec_id", "vector"]).take(pa.array(row)).append_column("cell", pa.array(cell.astype(np.int32)))

    asked = checkpointed(cells.filter(is_query).select("vec_id", "vector").mapInArrow(reach, "vec_id long, vector array<long>, cell int"))

    def blocks(n):
        return F.ceil(F.coalesce(n, F.lit(0)) / block_rows).cast("int")

    sizes = (
        cells.groupBy("cell").agg(F.count("*").alias("n"))
        .join(asked.groupBy("cell").agg(F.count("*").alias("m")), "cell")
        .select("cell", blocks(F.col("n")).alias("data_blocks"), blocks(F.col("m")).alias("query_blocks"))
    )
    sizes = F.broadcast(checkpointed(sizes))  # a row for each pivot at most

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one block of its side, once for each block of the other."""
        return side.join(sizes, "cell").select(
            "cell", "vec_id", "vector",
            F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_blocks")).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(other),
        )

    key = ["cell", "data", "query"]
    found = (
        dealt(asked, "query", "data").groupBy(*key)
        .cogroup(dealt(cells, "data", "query").groupBy(*key))
        .applyInArrow(lambda q, d: _best(q, d, k, width), "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)
