"""Exact top-k search by inner product, as tiled matrix products.

Entries lie in shards and queries in blocks, both of bounded size. One task multiplies a
block with a shard and keeps the best k of each query; these short lists are then merged
in a tree, a few shards at a time, so that no task ever sees a query's lists of all shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
QUERY_ROWS = 2_048
#: Lists merged at a time.
FAN_IN = 16


def scaled_to_integers(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of each component; null if one is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products: in floating point where all sums stay below 2**53."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _best_of_tile(k: int):
    def work(queries: pa.Table, entries: pa.Table) -> pa.Table:
        found = {"query_id": [], "shard": [], "score": [], "id": []}
        if queries.num_rows and entries.num_rows:
            entries = entries.sort_by("id")
            ids, vectors, shard = entries["id"].to_numpy(), _matrix(entries["vector"]), entries["shard"][0].as_py()
            names = queries["query_id"].to_numpy()
            asked = _matrix(queries["vector"])
            for at in range(0, len(names), 128):
                scores = _inner_products(asked[at : at + 128], vectors)
                for name, row in zip(names[at : at + 128], scores):
                    others = np.flatnonzero(ids != name)
                    values = row[others]
                    if len(values) > k:
                        others = others[values >= np.partition(values, len(values) - k)[len(values) - k]]
                    best = others[np.argsort(-row[others], kind="stable")[:k]]
                    found["query_id"].append(np.full(len(best), name))
                    found["shard"].append(np.full(len(best), shard))
                    found["score"].append(row[best])
                    found["id"].append(ids[best])
        return pa.table({c: pa.array(np.concatenate(v) if v else [], pa.int64()) for c, v in found.items()})

    return work


def top_k(queries: DataFrame, entries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, id, score``: the k entries with the largest inner product.

    Both tables hold ``id`` (long) and ``vector`` (array<long>). Equal scores go to the
    smaller id, ranks start at 1, and a query is never its own result. Only vectors of the
    same length are compared; rows with a null id or vector take no part. A query with
    fewer than k candidates gets all of them. Repeated entries all count; of queries with one
    id, the one with the smallest vector is asked. Products beyond 64 bits are not supported.
    """
    usable = "id is not null and vector is not null and size(vector) > 0"
    queries, entries = queries.where(usable).groupBy("id").agg(F.min("vector").alias("vector")), entries.where(usable)
    shards = -(-entries.count() // SHARD_ROWS) or 1
    blocks = -(-queries.count() // QUERY_ROWS) or 1
    width = F.size("vector").alias("width")

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(n)), F.lit(n)).cast("long")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    left = queries.select(F.col("id").alias("query_id"), "vector", width, dealt(blocks).alias("block"), each(shards).alias("shard"))
    right = entries.select("id", "vector", width, dealt(shards).alias("shard"), each(blocks).alias("block"))
    tile = ["width", "block", "shard"]
    best = left.groupBy(*tile).cogroup(right.groupBy(*tile)).applyInArrow(_best_of_tile(k), "query_id long, shard long, score long, id long")

    lists = best.groupBy("query_id", "shard").agg(F.collect_list(F.struct((-F.col("score")).alias("minus"), "id")).alias("best"))
    while shards > 1:
        shards = -(-shards // FAN_IN)
        lists = (
            lists.groupBy("query_id", F.floor(F.col("shard") / FAN_IN).alias("shard"))
            .agg(F.flatten(F.collect_list("best")).alias("best"))
            .withColumn("best", F.slice(F.array_sort("best"), 1, k))
        )
    ranked = lists.select("query_id", F.posexplode(F.array_sort("best")).alias("place", "found"))
    return ranked.select("query_id", (F.col("place") + 1).cast("int").alias("rank"), "found.id", (-F.col("found.minus")).alias("score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(
        F.col("vec_id").cast("long").alias("id"), scaled_to_integers(F.col("embedding")).alias("vector")
    )
    return top_k(vectors.where("id % 100 = 0"), vectors).withColumnRenamed("id", "vec_id")
