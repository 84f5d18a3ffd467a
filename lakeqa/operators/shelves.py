"""Approximate search for very many queries: entries and queries meet on shelves.

A shelf holds the entries of lists that lie near each other, so a query that looks into many lists
is sent to few shelves, once to each. A shelf with more entries or queries than fit in one task is
dealt out over several. What is moved grows with the entries and the queries, not with their pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeqa.operators.scan_search import ENTRY_ROWS, CoarseLists, NearestSoFar, best_of_all, matrix

#: Entries, and queries, that meet in one task, about.
SHELF_ROWS = 100_000
#: Fewer, down to this, where that gives more tasks work.
LEAST_ROWS = 10_000
TASKS = 64
#: Vectors compared with all centroids at a time.
STEP = 1024


@dataclass(frozen=True)
class Shelves:
    centroids: np.ndarray
    probes: int
    shelf: np.ndarray  # of each list
    entry_parts: np.ndarray  # of each shelf
    query_parts: np.ndarray

    @classmethod
    def planned(cls, centroids: np.ndarray, probes: int, entries: np.ndarray, n_entries: int, queries: np.ndarray, n_queries: int) -> Shelves:
        """Lay out shelves for so many entries and queries, given a sample of each."""
        size = min(SHELF_ROWS, max(LEAST_ROWS, n_entries // TASKS))
        lists = CoarseLists(centroids)
        filed = np.concatenate([lists.of(part) for part in _steps(entries)] or [np.zeros(0, int)])
        rows = np.bincount(filed, minlength=len(centroids)) * (n_entries / max(1, len(filed)))
        groups, small = [np.arange(len(centroids))], []
        while groups:
            group = groups.pop()
            if len(group) == 1 or rows[group].sum() <= size:
                small.append(group)
                continue
            # Halved across the direction in which the lists are spread most.
            spread = centroids[group] - centroids[group].mean(axis=0)
            order = np.argsort(spread @ np.linalg.svd(spread, full_matrices=False)[2][0], kind="stable")
            groups += np.array_split(group[order], 2)
        shelf = np.zeros(len(centroids), np.int32)
        for i, group in enumerate(small):
            shelf[group] = i
        held = np.bincount(shelf, weights=rows, minlength=len(small))
        one = np.ones(len(small), np.int32)
        plan = cls(centroids, probes, shelf, one, one)
        come = np.zeros(len(small))
        for part in _steps(queries):
            come += np.bincount(plan.visits(part)[1], minlength=len(small))
        parts = [np.maximum(1, np.ceil(x / most)).astype(np.int32) for x, most in ((held, SHELF_ROWS), (come * (n_queries / max(1, len(queries))), SHELF_ROWS))]
        return cls(centroids, probes, shelf, *parts)

    def visits(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which query goes to which shelf, and how far away the lists are that it looks into."""
        far = CoarseLists(self.centroids).distances(queries)
        reach = np.partition(far, self.probes - 1, axis=1)[:, self.probes - 1]
        query, one = np.nonzero(far <= reach[:, None])
        query, shelf = np.divmod(np.unique(query * len(self.entry_parts) + self.shelf[one]), len(self.entry_parts))
        return query, shelf, reach[query]


def _steps(vectors: np.ndarray) -> Iterator[np.ndarray]:
    return (vectors[at : at + STEP] for at in range(0, len(vectors), STEP))


def _placed(df: DataFrame, shelves: Shelves, place: Callable, own: np.ndarray, others: np.ndarray, names: tuple[str, str]) -> DataFrame:
    """``df`` on its shelves: each row in one part of its own side and in all parts of the other."""
    key, vec = df.columns

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), STEP):
                rows = batch.slice(at, STEP)
                row, shelf, reach = place(matrix(pa.chunked_array([rows.column(1)])))
                sent = rows.take(pa.array(row))
                more = [pa.array(x) for x in (shelf.astype(np.int32), reach.astype(np.float64), own[shelf], others[shelf])]
                yield pa.RecordBatch.from_arrays([*sent.columns, *more], [key, vec, "shelf", "reach", "own", "others"])

    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema]
    sent = df.mapInArrow(send, ", ".join([*types, "shelf int, reach double, own int, others int"]))
    part = F.pmod(F.xxhash64(key), F.col("own")).cast("int").alias(names[0])
    return sent.select(key, vec, "shelf", "reach", part, F.explode(F.sequence(F.lit(0), F.col("others") - 1)).alias(names[1]))


def search_shelves(queries: DataFrame, entries: DataFrame, shelves: Shelves, k: int, digits: int = 9) -> DataFrame:
    """``query key, rank, entry key, distance``; both tables have a key and a vector."""
    query_key, entry_key = queries.columns[0], entries.columns[0]
    lists = CoarseLists(shelves.centroids)

    def file(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.arange(len(vectors)), shelves.shelf[lists.of(vectors)], np.zeros(len(vectors))

    asked = _placed(queries, shelves, shelves.visits, shelves.query_parts, shelves.entry_parts, ("query_part", "entry_part"))
    stored = _placed(entries, shelves, file, shelves.entry_parts, shelves.query_parts, ("entry_part", "query_part"))
    types = [f"`{key}` {df.schema[key].dataType.simpleString()}" for key, df in ((query_key, queries), (entry_key, entries))]

    def compare(here: pa.Table, there: pa.Table) -> pa.Table:
        vectors, keys = matrix(there.column(1)), there.column(0).to_pandas().to_numpy()
        best = NearestSoFar(matrix(here.column(1)), k, digits)
        if len(here) and len(there):
            own = shelves.centroids[shelves.shelf == here.column("shelf")[0].as_py()]
            far = CoarseLists(own).distances(best.queries)
            reach = here.column("reach").to_numpy()[:, None]
            # A list at the very edge may be rounded otherwise here; it is looked into.
            near = CoarseLists(own, far <= reach + 1e-9 * (1 + np.abs(reach)))
            order = np.argsort(near.of(vectors), kind="stable")
            for at in range(0, len(order), ENTRY_ROWS):
                rows = order[at : at + ENTRY_ROWS]
                best.add(keys[rows], vectors[rows], near)
        found = best.found
        key = pa.array(found["entry"].to_numpy(), there.schema.types[0])
        return pa.table([here.column(0).take(pa.array(found["query"].to_numpy())), key, pa.array(found["distance"].to_numpy()), pa.array(found["rkey"].to_numpy())], [query_key, entry_key, "distance", "rkey"])

    cell = ["shelf", "query_part", "entry_part"]
    found = asked.groupBy(*cell).cogroup(stored.groupBy(*cell)).applyInArrow(compare, ", ".join([*types, "distance double, rkey double"]))
    return best_of_all(found, k, query_key, entry_key)
