"""Near-duplicate documents by bottom-k sketches, confirmed on whole shingle sets.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles reaches the threshold. One hash function orders all shingles, and a sketch
holds the k smallest hashes of a set, so two similar sets share most of their sketches.

1. Documents with equal sets become one class; only classes are compared.
2. Inverted lists map each of a class's smallest values to the classes that hold it.
   A value held by very many classes comes from a passage that is repeated everywhere.
   Classes look there only if such values make up over a third of their own: any others
   are found through the rest of their values.
3. Lists are compared in bounded tiles. First each class keeps only its most similar
   partner of a tile, which already joins up groups of copies, however large. Then only
   lists that still span several components are compared again, for all their links.
4. Pairs whose estimate from the union of both sketches is far below the threshold are
   left out; all others are confirmed on their whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeqa.broadcasting import broadcast_if_small
from lakeqa.llm.components import connected_components, saved
from lakeqa.llm.shingles import shingle_sets
from lakeqa.llm.tiles import map_groups, with_tiles

#: Values of a sketch, and of the wider ones used where very many classes are compared.
SKETCH = 64
WIDE = 512
#: Smallest values of a sketch that inverted lists are made of; fewer for common values.
KEYS = 24
COMMON_KEYS = 8
#: A value held by more classes than this is common.
COMMON = 64
TILE_ROWS = 512
#: Shared values that the members of a tile are compared by at a time.
COLUMNS = 4096
#: Partners of one document whose whole sets are checked together.
PART_ROWS = 256
#: Texts hashed at a time.
BATCH = 200


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """``id, n_shingles, set_key, sketch`` per row; equal sets have equal keys."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                sets = shingle_sets(part.column(1), words)
                keys = [s.sum(dtype=np.uint64).tobytes() + np.bitwise_xor.reduce(s * s).tobytes() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()), pa.array([s[:SKETCH].tobytes() for s in sets], pa.binary())],
                    ["id", "n_shingles", "set_key", "sketch"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("id"), "text").mapInArrow(
        scan, "id long, n_shingles long, set_key binary, sketch binary"
    )


def similar_sketches(a: np.ndarray, b: np.ndarray, size: int, threshold: int) -> bool:
    """Whether two sketches of up to ``size`` values leave ``threshold`` percent possible.

    The share of common values among the ``size`` smallest of the union estimates the
    similarity; four standard errors are allowed for.
    """
    union = np.union1d(a, b)[:size]
    last = union[-1]
    both = np.intersect1d(a[a <= last], b[b <= last], assume_unique=True)
    return len(both) >= _least(size, threshold) * len(union)


def _least(size: int, threshold: int) -> float:
    t = threshold / 100
    return t - 4 * math.sqrt(t * (1 - t) / size)


def _shingles(docs: DataFrame, wanted: DataFrame, words: int, size: int | None = None) -> DataFrame:
    """The rows of ``wanted (id, ...)`` with ``shingles``: the whole sets of their texts, or the ``size`` smallest hashes."""
    kept = [f for f in wanted.schema.fields if f.name != "id"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                sets = [s[:size].tobytes() for s in shingle_sets(part.column("text"), words)]
                names = ["id", *(f.name for f in kept)]
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), pa.array(sets, pa.binary())], [*names, "shingles"])

    # Texts are read where they lie unless very many are wanted.
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(broadcast_if_small(wanted), "id")
    schema = ", ".join(["id long", *(f"{f.name} {f.dataType.simpleString()}" for f in kept), "shingles binary"])
    return texts.mapInArrow(scan, schema)


def _check_part(threshold: int):
    """Pairs of the document ``hub`` with the others of its part whose whole sets are similar enough."""

    def work(part: pa.Table) -> pa.RecordBatch | None:
        hub, ids = part["hub"][0].as_py(), part["id"].to_pylist()
        sets = [np.frombuffer(x, np.uint64) for x in part["shingles"].to_pylist()]
        linked = set()
        for own in (s for i, s in zip(ids, sets) if i == hub):
            for other, members in zip(ids, sets):
                if other != hub and 100 * min(len(own), len(members)) >= threshold * max(len(own), len(members)):
                    both = len(np.intersect1d(own, members, assume_unique=True))
                    if 100 * both >= threshold * (len(own) + len(members) - both):
                        linked.add(other)
        if not linked:
            return None
        return pa.RecordBatch.from_arrays([pa.array([hub] * len(linked), pa.int64()), pa.array(sorted(linked), pa.int64())], ["a", "b"])

    return work


def _confirmed(pairs: DataFrame, docs: DataFrame, words: int, threshold: int) -> DataFrame:
    """The pairs ``a, b`` with 100 * intersection >= threshold * union on their whole sets.

    A document's set goes once to each partner that has more pairs than itself, in parts of
    bounded size, so sets move once and a document with very many partners is checked in many tasks.
    """
    ends = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).groupBy("id").agg(F.count("*").alias("n"))
    sized = pairs.join(ends.toDF("a", "n_a"), "a").join(ends.toDF("b", "n_b"), "b")
    first = (F.col("n_a") > F.col("n_b")) | (F.col("n_a") == F.col("n_b")) & (F.col("a") < F.col("b"))
    sized = sized.select(F.when(first, F.col("a")).otherwise(F.col("b")).alias("hub"), F.when(first, F.col("b")).otherwise(F.col("a")).alias("id"), F.greatest("n_a", "n_b").alias("n"))
    sized = sized.withColumn("part", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / PART_ROWS)).cast("int")).drop("n")
    members = saved(sized.union(sized.select("hub", F.col("hub").alias("id"), "part").distinct()))
    return map_groups(_shingles(docs, members, words), ["hub", "part"], _check_part(threshold), "a long, b long")


def _common_values(sketches: list[np.ndarray]) -> np.ndarray:
    """How many values each pair of sketches has in common, some values at a time."""
    _, value, held = np.unique(np.concatenate(sketches), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sketches)), [len(s) for s in sketches])
    shared = held[value] > 1
    column, owner = (np.cumsum(held > 1) - 1)[value[shared]], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    overlap = np.zeros((len(sketches), len(sketches)), np.float32)
    for first in range(0, int((held > 1).sum()), COLUMNS):
        a, b = np.searchsorted(column, (first, first + COLUMNS))
        has = np.zeros((len(sketches), COLUMNS), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        overlap += has @ has.T
    return overlap


def _tile_pairs(threshold: int, best_only: bool):
    """Pairs of one tile in different components that can be similar enough.

    Where both sketches hold a whole set that is certain, otherwise it is estimated. With
    ``best_only`` each class keeps only its most similar partner of the tile.
    """

    def work(tile: pa.Table) -> pa.RecordBatch | None:
        ids, part, block, size = (tile[c].to_numpy() for c in ("id", "component", "block", "n_shingles"))
        if len(ids) < 2 or (part == part[0]).all():
            return None
        sketches = [np.frombuffer(x, np.uint64) for x in tile["sketch"].to_pylist()]
        kept = np.array([len(s) for s in sketches])
        overlap = _common_values(sketches)
        union = kept[:, None] + kept[None, :] - overlap
        width = WIDE if tile["common"][0].as_py() else SKETCH
        whole = kept == size
        certain = whole[:, None] & whole[None, :]
        enough = np.where(certain, 100 * overlap >= threshold * union, overlap >= _least(width, threshold) * np.maximum(kept[:, None], kept[None, :]))
        enough &= 100 * np.minimum(size[:, None], size[None, :]) >= threshold * np.maximum(size[:, None], size[None, :])
        enough &= part[:, None] != part[None, :]
        if tile["tile_a"][0].as_py() != tile["tile_b"][0].as_py():
            enough &= block[:, None] != block[None, :]
        if best_only:
            best = np.where(enough, overlap / union, 0).argmax(axis=1)
            found = [(i, j) for i, j in enumerate(best.tolist()) if enough[i, j]]
        else:
            found = np.argwhere(np.triu(enough)).tolist()
        pairs = {tuple(sorted((ids[i], ids[j]))) for i, j in found if certain[i, j] or similar_sketches(sketches[i], sketches[j], width, threshold)}
        if not pairs:
            return None
        a, b = zip(*pairs)
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return work


def _first_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each of the smallest values of every sketch, with its place among them."""
    for batch in batches:
        firsts = [np.frombuffer(x, np.int64)[:KEYS] for x in batch.column("sketch").to_pylist()]
        sizes = np.array([len(x) for x in firsts], np.int32)
        if len(sizes):
            places = np.concatenate([np.arange(n, dtype=np.int32) for n in sizes])
            columns = [np.concatenate(firsts), np.repeat(batch.column("id").to_numpy(), sizes), places, np.repeat(sizes, sizes)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["value", "id", "place", "n_keys"])


def _candidates(members: DataFrame, sketches: DataFrame, work) -> DataFrame:
    """Distinct pairs that ``work`` finds in the lists that span more than one component."""
    spans = members.groupBy("value").agg(F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
    members = members.join(spans.where("low != high").select("value", "size"), "value").join(sketches, ["id", "common"])
    tiled = with_tiles(members, F.col("size"), F.col("id"), TILE_ROWS).drop("size")
    return map_groups(tiled, ["value", "tile_a", "tile_b"], work, "a long, b long").distinct()


def near_document_groups(docs: DataFrame, words: int = 5, threshold: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs (doc_id, text)``.

    ``threshold`` is the least Jaccard similarity of a link, in percent. ``component_id``
    is the smallest doc_id reachable by links and ``kept`` marks that document. A null,
    empty or wordless text has no shingles and is linked with nothing, itself its
    component. A row without doc_id gets null and is kept. Rows that share a doc_id count
    as one document whose texts are all compared. Other columns are ignored.
    """
    rows = saved(_sketches(docs, words))
    classes = saved(
        rows.where("n_shingles > 0 and id is not null")
        .groupBy("n_shingles", "set_key")
        .agg(F.min("id").alias("id"), F.first("sketch").alias("sketch"))
    )

    entries = classes.select("id", "sketch").mapInArrow(_first_values, "value long, id long, place int, n_keys int")
    lists = entries.groupBy("value").agg(F.count("*").alias("size")).where("size > 1")
    shared = saved(entries.join(lists, "value"))
    common = shared.groupBy("id").agg((F.count_if(F.col("size") > COMMON) * 3 > F.first("n_keys")).alias("mostly_common"))
    shared = shared.join(common, "id").where((F.col("size") <= COMMON) | F.col("mostly_common") & (F.col("place") < COMMON_KEYS))
    shared = saved(shared.select("value", "id", (F.col("size") > COMMON).alias("common")))
    wide = _shingles(docs, saved(shared.where("common").select("id").distinct()), words, WIDE).select("id", F.lit(True).alias("common"), F.col("shingles").alias("sketch"))
    sketches = classes.select("id", F.lit(False).alias("common"), "sketch").union(wide)
    sketches = saved(sketches.join(classes.select("id", "n_shingles"), "id"))

    links = None
    for best_only in (True, False):
        members = shared.withColumn("component", F.col("id"))
        if links is not None:
            found = connected_components(links)
            members = shared.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
        pairs = saved(_candidates(members, sketches, _tile_pairs(threshold, best_only)))
        more = saved(_confirmed(pairs, docs, words, threshold))
        links = more if links is None else links.union(more)

    same_set = rows.where("n_shingles > 0 and id is not null").join(classes.select("n_shingles", "set_key", F.col("id").alias("first")), ["n_shingles", "set_key"])
    return _labelled(rows, same_set, links)


def _labelled(rows: DataFrame, same_set: DataFrame, links: DataFrame) -> DataFrame:
    groups = connected_components(links.union(same_set.where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b"))))
    out = rows.select("id", "n_shingles").join(groups, "id", "left")
    component = F.coalesce("component", "id")
    return out.select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")
    )


def near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: one row per document with its group."""
    return near_document_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
