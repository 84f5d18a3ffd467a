"""Mine hard negatives for anchors by the threshold algorithm.

An anchor's positives are the rows of its own label most similar to it. Hard negatives are
rows of other labels that are nearly as similar as a positive, but not more. Similarity is an
integer inner product.

Rows lie in shards of bounded size. A shard keeps, for every dimension, its rows in the order
of that component. For an anchor all these lists are read together, from the end that the
sign of the anchor's component favours, and every row that turns up is scored on its whole
vector. The components where reading has come to bound the score of all rows not seen yet, so
reading stops as soon as that threshold falls below everything still of interest. The short
lists of the shards are merged per anchor.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeqa.llm.components import saved
from lakeqa.llm.top_k import scaled_to_integers

SHARD_ROWS = 8_192
ANCHOR_ROWS = 512
#: Places of every list that are read first; then twice as many each time.
FIRST_READ = 32


class SortedLists:
    """Rows of a shard with a list for each dimension, in ascending order of its component."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(vectors, self.order, axis=0)

    def search(self, anchor: np.ndarray, wanted: np.ndarray, done: Callable[[int, np.ndarray], bool]) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the ``wanted`` rows read until ``done(threshold, scores)``.

        No row that has not been read scores more than the threshold.
        """
        n = len(self.vectors)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        unseen = wanted.copy()
        rows, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        depth, read = min(n, FIRST_READ), 0
        while True:
            new = np.zeros(n, bool)
            new[self.order[n - depth : n - read, up].ravel()] = True
            new[self.order[read:depth, down].ravel()] = True
            new &= unseen
            if not len(up) and not len(down):
                new = unseen.copy()  # a zero anchor scores 0 with every row
                depth = n
            fresh = np.flatnonzero(new)
            unseen[fresh] = False
            rows.append(fresh)
            scores.append(self.vectors[fresh] @ anchor)
            threshold = int(self.sorted[n - depth, up] @ anchor[up] + self.sorted[depth - 1, down] @ anchor[down])
            if depth == n or done(threshold, np.concatenate(scores)):
                return np.concatenate(rows), np.concatenate(scores)
            depth, read = min(n, 2 * depth), depth


def kth_best(scores: np.ndarray, k: int) -> float:
    """The kth highest score, or minus infinity where there are fewer."""
    return float(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else -np.inf


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _best(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, equal ones by id."""
    return np.lexsort((ids[rows], -scores))[:k]


def _table(columns: dict[str, list[int]]) -> pa.Table:
    return pa.table({name: pa.array(values, pa.int64()) for name, values in columns.items()})


def _positives_of_shard(k: int):
    def work(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found: dict[str, list[int]] = {"anchor_id": [], "version": [], "id": [], "score": []}
        if anchors.num_rows and rows.num_rows:
            ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"])
            asked = anchors["label"].to_numpy()
            for label in np.unique(asked):
                same = np.flatnonzero(labels == label)
                if not len(same):
                    continue
                lists, names = SortedLists(vectors[same]), ids[same]
                chosen = anchors.filter(pa.array(asked == label))
                for anchor_id, version, vector in zip(chosen["anchor_id"].to_pylist(), chosen["version"].to_pylist(), _matrix(chosen["vector"])):
                    got, scores = lists.search(vector, names != anchor_id, lambda threshold, seen: threshold < kth_best(seen, k))
                    for i in _best(got, scores, names, k):
                        for column, value in zip(found.values(), (anchor_id, version, names[got[i]], scores[i])):
                            column.append(value)
        return _table(found)

    return work


def _negatives_of_shard(k: int, percent: int):
    def work(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found: dict[str, list[int]] = {"anchor_id": [], "version": [], "place": [], "id": [], "score": []}
        if anchors.num_rows and rows.num_rows:
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            lists = SortedLists(_matrix(rows["vector"]))
            columns = (anchors[c].to_pylist() for c in ("anchor_id", "version", "label", "positives"))
            for anchor_id, version, label, positives, vector in zip(*columns, _matrix(anchors["vector"])):
                # From percent of the positive's score, rounded up, to the whole; empty below 0.
                windows = [(-(-percent * p // 100), p) for p in positives]

                def done(threshold: int, seen: np.ndarray) -> bool:
                    return all(low > high or threshold < low or threshold < kth_best(seen[(seen >= low) & (seen <= high)], k) for low, high in windows)

                got, scores = lists.search(vector, labels != label, done)
                for place, (low, high) in enumerate(windows):
                    inside = (scores >= low) & (scores <= high)
                    rows_in, scores_in = got[inside], scores[inside]
                    for i in _best(rows_in, scores_in, ids, k):
                        for column, value in zip(found.values(), (anchor_id, version, place, ids[rows_in[i]], scores_in[i])):
                            column.append(value)
        return _table(found)

    return work


def _search_shards(anchors: DataFrame, rows: DataFrame, work, schema: str) -> DataFrame:
    """``work`` on every block of anchors with every shard of rows whose vectors are as long."""
    shards, blocks = -(-rows.count() // SHARD_ROWS) or 1, -(-anchors.count() // ANCHOR_ROWS) or 1

    def dealt(key: str, n: int) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(n)), F.lit(n)).cast("int")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    cell = ["width", "block", "shard"]
    left = anchors.withColumns({"width": F.size("vector"), "block": dealt("anchor_id", blocks)}).withColumn("shard", each(shards))
    right = rows.withColumns({"width": F.size("vector"), "shard": dealt("id", shards)}).withColumn("block", each(blocks))
    return left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(work, schema)


def _ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)


def hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both tables hold ``id`` (long), ``label`` (long) and ``vector`` (array<long>). For each
    anchor and each of its ``positives`` best rows of the same label, the ``negatives`` best
    rows of other labels whose score is at least ``percent`` percent of the positive's and at
    most all of it. Equal scores go to the smaller id, and fewer candidates give fewer rows;
    positives without any give none. Rows with a null id, label, vector or component, or with
    an empty vector, take no part, and only vectors of one length meet. Exact repeats of a row
    count once. Rows that share an id but nothing else are each a candidate, though never for
    their own id. Other columns are ignored. Scores beyond 64 bits are not supported.
    """
    usable = "id is not null and label is not null and size(vector) > 0 and forall(vector, x -> x is not null)"
    rows, anchors = (saved(df.select(F.col("id").cast("long"), F.col("label").cast("long"), "vector").where(usable).distinct()) for df in (rows, anchors))
    # Renamed, since both tables may come from one.
    anchors = anchors.toDF("anchor_id", "kind", "values").select("anchor_id", F.xxhash64("kind", "values").alias("version"), F.col("kind").alias("label"), F.col("values").alias("vector"))

    found = _search_shards(anchors, rows, _positives_of_shard(positives), "anchor_id long, version long, id long, score long")
    best = saved(_ranked(found, ["anchor_id", "version"], positives).withColumn("place", F.col("rank") - 1))
    # At most ``positives`` scores for each anchor, in the order of their places.
    scores = best.groupBy("anchor_id", "version").agg(F.array_sort(F.collect_list(F.struct("place", "score"))).alias("found"))
    asked = anchors.join(scores.select("anchor_id", "version", F.col("found.score").alias("positives")), ["anchor_id", "version"])

    schema = "anchor_id long, version long, place long, id long, score long"
    near = _ranked(_search_shards(asked, rows, _negatives_of_shard(negatives, percent), schema), ["anchor_id", "version", "place"], negatives)
    near = near.select("anchor_id", "version", "place", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    known = best.select("anchor_id", "version", "place", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return near.join(known, ["anchor_id", "version", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector, with every seventh vector's label moved on by one."""
    label = F.col("label").cast("long")
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(
        F.col("vec_id").cast("long").alias("id"),
        F.when(F.col("vec_id") % 7 == 0, (label + 1) % 10).otherwise(label).alias("label"),
        scaled_to_integers(F.col("embedding"), 256).alias("vector"),
    )
    return hard_negatives(vectors.where("id % 100 = 0"), vectors)
