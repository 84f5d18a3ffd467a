"""Approximate nearest entries for indexes too large for exact search (inverted lists).

Spark ML's k-means fits coarse centroids on a bounded sample of the entries, and every entry
is filed under its nearest one. A query looks only into the lists whose centroids are nearest to
it. For a bounded number of queries the index is read once where it lies and each entry meets
just the queries that look into its list: rough distances first, exact ones for the few best.
For more queries, neighbouring lists are put on one shelf, and every entry and query is sent only
to the shelves that it belongs to. How many lists they look into is then measured on some of them.
Only centroids and bounded samples reach the driver. Returned distances are exact; only candidates can
be missed.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeqa.operators.knn import SCAN_QUERIES, few_queries, nearest
from lakeqa.operators.scan_search import CoarseLists, matrix, scan_nearest
from lakeqa.operators.shelves import Shelves, search_shelves
from lakeqa.workspace import shared_root

#: Entries that centroids are fitted on, at most about.
SAMPLE_ROWS = 20_000
#: Fewer lists than this are probed for the most part.
SMALL = 50
#: Queries that show where many queries look, and how many of them are searched in full to see how far.
SAMPLE_QUERIES = 5_000
FULL_QUERIES = 500
#: Share of their nearest entries that must lie in the lists they look into.
COVERED = 0.98


def approx_nearest(
    queries: DataFrame,
    entries: DataFrame,
    k: int = 4,
    *,
    lists: int | None = None,
    probes: int | None = None,
    query_key: str = "question_id",
    entry_key: str = "doc_id",
    query_vec: str = "embedding",
    entry_vec: str = "embedding",
    seed: int = 17,
    block_rows: int = 2048,
    scan_queries: int = SCAN_QUERIES,
) -> DataFrame:
    """``query_key, rank, entry_key, distance`` for the approximate k nearest entries.

    ``lists`` defaults to the square root of the entry count. ``probes`` defaults to a quarter
    of the lists, and to three quarters of fewer than ``SMALL`` lists, where vectors are too
    scattered for less; both keep recall above 95%. For more than ``scan_queries`` queries it
    defaults to what ``COVERED`` of the nearest entries need. Fewer probes trade recall for speed.
    """
    n = entries.count()
    nlists = lists or max(1, int(round(math.sqrt(n))))
    if nlists < 2:
        return nearest(queries, entries, k, query_key=query_key, entry_key=entry_key, query_vec=query_vec, entry_vec=entry_vec, block_rows=block_rows)
    nprobes = min(nlists, probes or max(1, math.ceil(nlists * (0.75 if nlists < SMALL else 0.25))))
    features = entries.select(entry_key, F.col(entry_vec).alias("__vec"), array_to_vector(F.col(entry_vec).cast("array<double>")).alias("features"))
    sample = features.select("features").sample(min(1.0, SAMPLE_ROWS / n), seed=seed).cache()
    try:
        model = KMeans(k=nlists, seed=seed, maxIter=10, featuresCol="features").fit(sample)
    finally:
        sample.unpersist()
    centres = np.array(model.clusterCenters())
    asked = few_queries(queries, query_key, query_vec, scan_queries)
    if asked is None:
        asked, stored = queries.select(query_key, query_vec), entries.select(entry_key, entry_vec)
        shelves = _shelves(asked, stored, centres, k, probes, n, seed)
        found = search_shelves(asked, stored, shelves, k)
    else:
        lists_of = CoarseLists.probing(centres, matrix(asked.column(1)), nprobes)
        found = scan_nearest(asked, entries, k, query_key=query_key, entry_key=entry_key, entry_vec=entry_vec, lists=lists_of)
    shared_root(entries.sparkSession)
    found = found.checkpoint()
    # The lists that a query probes may hold fewer than k entries: those queries are searched in full.
    complete = found.groupBy(query_key).count().where(F.col("count") >= min(k, n)).select(query_key)
    short = queries.join(complete, query_key, "left_anti")
    rest = nearest(short, entries, k, query_key=query_key, entry_key=entry_key, query_vec=query_vec, entry_vec=entry_vec, block_rows=block_rows)
    return found.join(complete, query_key, "left_semi").unionByName(rest)


def _shelves(queries: DataFrame, entries: DataFrame, centres: np.ndarray, k: int, probes: int | None, n: int, seed: int) -> Shelves:
    """Shelves of bounded size for keyed vectors, laid out by samples of both sides."""
    (query_key, query_vec), (entry_key, entry_vec) = queries.columns, entries.columns
    asked = queries.count()
    some = queries.sample(min(1.0, SAMPLE_QUERIES / max(1, asked)), seed=seed).toArrow()
    vectors = matrix(some.column(1))
    if probes is None:
        few = some.slice(0, FULL_QUERIES)
        best = scan_nearest(few, entries, k, query_key=query_key, entry_key=entry_key, entry_vec=entry_vec)
        place = {key: i for i, key in enumerate(few.column(0).to_pylist())}
        best = F.broadcast(best.select(query_key, entry_key)).join(entries, entry_key).select(query_key, entry_vec).toArrow()
        probes = _lists_needed(centres, vectors[[place[key] for key in best.column(0).to_pylist()]], matrix(best.column(1)))
    stored = matrix(entries.select(entry_vec).sample(min(1.0, SAMPLE_ROWS / n), seed=seed).toArrow().column(0))
    return Shelves.planned(centres, min(len(centres), probes), stored, n, vectors, asked)


def _lists_needed(centres: np.ndarray, queries: np.ndarray, found: np.ndarray) -> int:
    """How many lists, nearest first, must be looked into to meet ``COVERED`` of the pairs."""
    if not len(found):
        return len(centres)
    lists = CoarseLists(centres)
    to_lists = lists.distances(queries)
    to_own = np.take_along_axis(to_lists, lists.of(found)[:, None], axis=1)
    return int(np.quantile((to_lists <= to_own).sum(axis=1), COVERED, method="higher"))
