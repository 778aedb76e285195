"""Exact nearest vectors by inner product.

Vectors stay where they are read.  Queries are sent to them in blocks of
bounded size; each task multiplies tiles of queries and vectors, keeps the
best of each tile, and the short lists of all tasks are merged in two levels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skewstar.workspace import checkpoint_root

#: Vectors, and queries, multiplied at once.
TILE = 2048
#: Lists of so many tasks are merged at the first level.
FAN_IN = 64
#: Largest integer up to which every one has an exact double.
EXACT_DOUBLE = 1 << 53
LARGEST = 2.0**63
FOUND = "query_id long, vec_id long, score long, part int"


def scores_of(queries: np.ndarray, vectors: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows, through doubles where these hold
    every sum exactly.  Only products that are ``allowed`` have to fit 64 bits."""
    doubles = queries.astype(np.float64), vectors.astype(np.float64)
    size = queries.shape[1]
    bound = size * np.prod([np.abs(x).max(initial=0) for x in doubles])
    if bound < EXACT_DOUBLE:
        return (doubles[0] @ doubles[1].T).astype(np.int64)
    if bound >= LARGEST:
        inexact = size * 2.0**-50 * (np.abs(doubles[0]) @ np.abs(doubles[1]).T)
        if (allowed & (np.abs(doubles[0] @ doubles[1].T) + inexact >= LARGEST)).any():
            raise OverflowError("inner products exceed 64 bits")
    # Partial sums may wrap around; the total is right again if it fits.
    return queries @ vectors.T


def best_columns(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """For each row, the columns of its ``k`` best allowed scores, best first;
    of equal scores the leftmost comes first.  Columns not allowed come last."""
    size = scores.shape[1]
    if size > k and int(np.abs(scores).max(initial=0)) < (1 << 62) // size:
        ranked = np.where(allowed, scores * size - np.arange(size), np.iinfo(np.int64).min)
        top = np.argpartition(ranked, size - k, axis=1)[:, size - k :]
        return np.take_along_axis(top, np.argsort(-np.take_along_axis(ranked, top, 1), axis=1), 1)
    order = np.lexsort((np.broadcast_to(np.arange(size), scores.shape), -scores, ~allowed), axis=1)
    return order[:, :k]


class BestSoFar:
    """The ``k`` best of each query over the tiles seen."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.found: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None

    def add(self, vec_ids: np.ndarray, vectors: np.ndarray) -> None:
        names = np.broadcast_to(vec_ids, (len(self.ids), len(vec_ids)))
        allowed = names != self.ids[:, None]
        scores = scores_of(self.queries, vectors, allowed)
        top = best_columns(scores, allowed, self.k)
        new = tuple(np.take_along_axis(x, top, 1) for x in (scores, names, allowed))
        if self.found:
            both = tuple(np.concatenate(pair, axis=1) for pair in zip(self.found, new))
            order = np.lexsort((both[1], -both[0], ~both[2]), axis=1)[:, : self.k]
            new = tuple(np.take_along_axis(x, order, 1) for x in both)
        self.found = new

    def rows(self) -> pd.DataFrame:
        scores, names, allowed = self.found
        queries = np.broadcast_to(self.ids[:, None], names.shape)
        return pd.DataFrame({"query_id": queries[allowed], "vec_id": names[allowed], "score": scores[allowed]})


def by_length(ids: pd.Series, vectors: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids in ascending order with their vectors as rows, for each vector length."""
    lengths = vectors.map(len)
    for length in lengths.unique():
        same = ids[lengths == length].sort_values(kind="stable")
        yield same.to_numpy(np.int64), np.stack(vectors[same.index].to_numpy()).astype(np.int64)


def _blocks(queries: DataFrame, block_bytes: int) -> Iterator[list[tuple[int, bytes]]]:
    """Queries in blocks of at most ``block_bytes``, or of one query, read
    partition by partition."""

    def as_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["vector"] = [np.asarray(v, dtype="<i8").tobytes() for v in batch["vector"]]
            yield batch

    block, size = [], 0
    for row in queries.mapInPandas(as_bytes, "id long, vector binary").toLocalIterator():
        vector = bytes(row["vector"])
        if block and size + len(vector) > block_bytes:
            yield block
            block, size = [], 0
        block.append((row["id"], vector))
        size += len(vector)
    if block:
        yield block


def merge_best(found: DataFrame, k: int, *group: str) -> DataFrame:
    order = Window.partitionBy("query_id", *group).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, block_bytes: int = 64 << 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both tables hold ``(id long, vector array<long>)`` without nulls.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores go to
    the smaller id, vectors with the query's own id are left out, and a query
    with fewer than ``k`` others of its length gets them all.  Equal rows of
    ``queries`` are one query; equal rows of ``vectors`` each take a rank.

    At most ``block_bytes`` of queries are held by the driver and sent to the
    tasks at once, so their memory doesn't grow with the tables.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    found = None
    for block in _blocks(queries.dropDuplicates(["id", "vector"]), block_bytes):
        sent = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            part = TaskContext.get().partitionId() // FAN_IN
            tiles: dict[int, list[BestSoFar]] = {}
            block_ids = pd.Series([query for query, _ in sent.value])
            block_vectors = pd.Series([np.frombuffer(vector, "<i8") for _, vector in sent.value])
            for ids, rows in by_length(block_ids, block_vectors):
                tiles[rows.shape[1]] = [
                    BestSoFar(ids[at : at + TILE], rows[at : at + TILE], k) for at in range(0, len(ids), TILE)
                ]
            for batch in batches:
                for ids, rows in by_length(batch["id"], batch["vector"]):
                    for at in range(0, len(ids), TILE):
                        for tile in tiles.get(rows.shape[1], []):
                            tile.add(ids[at : at + TILE], rows[at : at + TILE])
            for tile in (tile for same in tiles.values() for tile in same if tile.found):
                yield tile.rows().assign(part=part)

        best = merge_best(vectors.mapInPandas(search, FOUND), k, "part").drop("rank").checkpoint()
        sent.unpersist()
        found = best if found is None else found.unionByName(best)
    if found is None:
        found = spark.createDataFrame([], FOUND)
    return merge_best(found, k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def quantised(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(id, vector)`` with each component ``x`` as ``floor(256 * x)``.  Rows
    without an id, and vectors that are null or hold a null, infinite or NaN
    component, are left out."""
    vector = F.col(vector_column).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col(id_column).isNotNull() & usable).select(
        F.col(id_column).cast("long").alias("id"),
        F.transform(vector, lambda x: F.floor(x * 256)).alias("vector"),
    )


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five embeddings nearest to each whose id is divisible by 50."""
    vectors = quantised(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    return nearest(vectors, vectors.where(F.col("id") % 50 == 0))
