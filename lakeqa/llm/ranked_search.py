"""Rank documents for a set of texts by weighted common terms, exactly.

A document is a vector of impacts, one for each term asked about, and an item a vector of
weights; the score is their inner product. Every task orders its documents' vectors by
length into buckets. The length of an item's vector times that of a bucket's longest bounds
every score in the bucket (Cauchy-Schwarz), so whole buckets are skipped once an item has
good enough documents. Inside a bucket the item's heaviest coordinates and the lengths of
what is left of both vectors give a closer bound for each document. Whatever passes is scored
in integers. Only each task's few best documents are merged.

Texts are read twice, for the counts and for the scores, and never moved.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeqa.llm.licenses import documents_with
from lakeqa.llm.words import WORD_PATTERN, each_text, words_of

#: Terms of all the items that are looked for together; more items take further readings.
ITEM_TERMS = 50_000
#: Documents whose vectors are ordered together, and numbers in the matrix of a bucket.
CHUNK = 4096
BUCKET_CELLS = 2_000_000
#: Heaviest coordinates of an item that the closer bound looks at.
FOCUS = 8
#: Bounds are computed in floating point; this keeps them on the safe side.
SLACK = 1 + 1e-9


@dataclass(frozen=True)
class Item:
    number: int
    item_id: int | None
    terms: np.ndarray  # heaviest first
    weights: np.ndarray

    @property
    def length(self) -> float:
        return float(np.sqrt((self.weights.astype(float) ** 2).sum()))


@dataclass(frozen=True)
class Corpus:
    """Documents with a term, all their terms, and the documents that hold each term."""

    documents: int
    terms: int
    holding: dict[bytes, int]

    def weight(self, term: bytes) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * self.holding.get(term, 0) + 1)))

    def impacts(self, times: np.ndarray, n_terms: int) -> np.ndarray:
        """What each term's occurrences in a document of ``n_terms`` terms are worth."""
        size = 100 - 75 + (75 * n_terms * self.documents) // self.terms
        return (1_000_000_000 * times) // (1000 * times + 8 * size)


def corpus_counts(docs: DataFrame, vocabulary: frozenset[bytes]) -> Corpus:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = terms = 0
        for batch in batches:
            for text in each_text(batch.column(0)):
                n = len(words_of(text))
                documents, terms = documents + (n > 0), terms + n
        yield pa.RecordBatch.from_arrays([pa.array([documents], pa.int64()), pa.array([terms], pa.int64())], ["documents", "terms"])

    total = docs.select("text").mapInArrow(count, "documents long, terms long").agg(F.sum("documents"), F.sum("terms")).first()
    return Corpus(total[0] or 0, total[1] or 0, documents_with(docs, vocabulary))


class BestDocuments:
    """The k best documents of each item among those seen so far."""

    def __init__(self, items: list[Item], n_terms: int, k: int):
        self.items, self.n_terms, self.k = items, n_terms, k
        self.scores = [np.zeros(0, np.int64) for _ in items]
        self.ids = [np.zeros(0, np.int64) for _ in items]
        #: The least score that can still enter each item's list.
        self.least = np.ones(len(items))
        self.lengths = np.array([item.length for item in items])

    def add(self, ids: list[int], vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Go through documents given as their terms and impacts, longest vectors first."""
        lengths = np.array([np.sqrt((impacts.astype(float) ** 2).sum()) for _, impacts in vectors])
        order = np.argsort(-lengths, kind="stable")
        rows = max(1, min(512, BUCKET_CELLS // max(1, self.n_terms)))
        for at in range(0, len(order), rows):
            bucket = order[at : at + rows]
            near = np.flatnonzero(self.lengths * lengths[bucket[0]] * SLACK >= self.least)
            if not len(near):
                break  # every later bucket is shorter
            matrix = np.zeros((self.n_terms, len(bucket)), np.int64)
            for column, row in enumerate(bucket):
                terms, impacts = vectors[row]
                matrix[terms, column] = impacts
            names, squares = np.array([ids[row] for row in bucket]), lengths[bucket] ** 2
            for i in near:
                self._search(i, matrix, names, squares)

    def _search(self, i: int, matrix: np.ndarray, names: np.ndarray, squares: np.ndarray) -> None:
        item = self.items[i]
        heavy, weights = item.terms[:FOCUS], item.weights[:FOCUS].astype(float)
        part = matrix[heavy].astype(float)
        rest = max(0.0, self.lengths[i] ** 2 - (weights**2).sum())
        bound = weights @ part + np.sqrt(rest * SLACK * np.maximum(0.0, squares * SLACK - (part**2).sum(axis=0)))
        near = np.flatnonzero(bound * SLACK >= self.least[i])
        if not len(near):
            return
        scores = item.weights @ matrix[item.terms[:, None], near]
        good = scores >= self.least[i]
        scores, names = np.concatenate([self.scores[i], scores[good]]), np.concatenate([self.ids[i], names[near[good]]])
        best = np.lexsort((names, -scores))[: self.k]
        self.scores[i], self.ids[i] = scores[best], names[best]
        if len(best) == self.k:
            self.least[i] = self.scores[i][-1]


def _best_of_tasks(docs: DataFrame, items: list[Item], term_numbers: dict[bytes, int], corpus: Corpus, k: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(items, len(term_numbers), k)
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                ids, vectors = [], []
                for doc_id, text in zip(part.column(0).to_pylist(), each_text(part.column(1))):
                    words = words_of(text)
                    times = Counter(n for n in map(term_numbers.get, words) if n is not None)
                    if times:
                        ids.append(doc_id)
                        found = np.fromiter(times.values(), np.int64, len(times))
                        vectors.append((np.fromiter(times, np.int64, len(times)), corpus.impacts(found, len(words))))
                if ids:
                    best.add(ids, vectors)
        for item, scores, names in zip(items, best.scores, best.ids):
            n = len(scores)
            columns = [pa.array([item.number] * n, pa.int32()), pa.array([item.item_id] * n, pa.int64()), pa.array(names, pa.int64()), pa.array(scores, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["item", "item_id", "doc_id", "score"])

    return docs.mapInArrow(scan, "item int, item_id long, doc_id long, score long")


def _first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_documents(items: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the k best rows of ``docs (doc_id, text)`` for each of ``items (item_id, text)``.

    A document scores for every term of the item, repeats included: the rarer the term and
    the more often it stands in a short document, the more. Equal scores go to the smaller
    doc_id. Only scores above 0 count, so an item without terms, or with none in common with
    any document, gets no rows. Null texts have no terms. Exact repeats of an item count once;
    items that share an id but not their text are ranked each for itself. Repeated documents
    are ranked each; one without doc_id counts in the statistics but is never returned. Other
    columns are ignored.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    terms = items.agg(F.sum(F.regexp_count("text", F.lit(WORD_PATTERN)))).first()[0] or 0
    blocks = -(-terms // ITEM_TERMS) or 1
    found = None
    for block in range(blocks):
        # A bounded part of the items goes to every task; the documents are read where they lie.
        asked = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        counts = [Counter(words_of(row["text"].encode())) for row in asked]
        numbers = {term: n for n, term in enumerate(sorted(set().union(*counts)))}
        corpus = corpus_counts(docs, frozenset(numbers))
        prepared = []
        for n, (row, times) in enumerate(zip(asked, counts)):
            weights = sorted(((corpus.weight(term) * often, numbers[term]) for term, often in times.items()), reverse=True)
            if weights:
                prepared.append(Item(n * blocks + block, row["item_id"], np.array([t for _, t in weights]), np.array([w for w, _ in weights], np.int64)))
        best = _best_of_tasks(docs.where("doc_id is not null"), prepared, numbers, corpus, k)
        found = best if found is None else found.union(best)
    # In two steps, so that no task gets the lists of all tasks for an item.
    found = _first(found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64))), ["item", "part"], k)
    return _first(found, ["item"], k).select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that each benchmark item has most in common with."""
    items, docs = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("benchmark", "documents"))
    return rank_documents(items, docs)
