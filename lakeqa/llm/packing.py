"""Pack tokenised documents into rows of one length for training.

Documents longer than a row are split into pieces without losing a token. Pieces are then
placed from the longest to the shortest, each in the row that it fills best. A segment tree
over the free capacities finds that row in a few steps. Rows are made up among the documents
of one Arrow batch, so memory stays bounded and a lost task can simply be run again.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

#: The split rule that belongs to the published byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PACKED = "input_ids array<int>, position_ids array<int>, cu_seqlens array<int>, doc_ids array<long>, doc_starts array<int>"


class CapacityTree:
    """Rows by free capacity; finds the fullest row that still has room for a piece."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, free: int, row: int) -> None:
        self.rows[free].append(row)
        self._count(free, 1)

    def _count(self, free: int, change: int) -> None:
        node = self.leaves + free
        while node:
            self.open[node] += change
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return ``(free, row)`` with the least ``free >= size``."""
        node = self.leaves + size
        while not self.open[node]:
            while node & 1:  # a right child: what lies further right hangs higher up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not self.open[node]:
                node += 1
        free = node - self.leaves
        self._count(free, -1)
        return free, self.rows[free].pop()


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Indexes of ``sizes`` (each at most ``capacity``) by row."""
    rows: list[list[int]] = []
    tree = CapacityTree(capacity)
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        free, row = tree.take(sizes[piece]) or (capacity, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if free > sizes[piece]:
            tree.add(free - sizes[piece], row)
    return rows


def pack_rows(tokens: list[np.ndarray], doc_ids: list[int | None], length: int, pad: int) -> pa.RecordBatch:
    """Packed rows of the given documents, as described in ``pack_documents``."""
    pieces = [(d, at) for d, ids in enumerate(tokens) for at in range(0, len(ids), length)]
    sizes = [min(length, len(tokens[d]) - at) for d, at in pieces]
    rows = best_fit_decreasing(sizes, length)
    ids = np.full((len(rows), length), pad, np.int32)
    positions = np.zeros((len(rows), length), np.int32)
    ends, owners, starts = [], [], []
    count = np.arange(length, dtype=np.int32)
    for r, row in enumerate(rows):
        at, bounds = 0, [0]
        for piece in row:
            (d, start), size = pieces[piece], sizes[piece]
            ids[r, at : at + size] = tokens[d][start : start + size]
            positions[r, at : at + size] = count[:size]
            at += size
            bounds.append(at)
        ends.append(bounds)
        owners.append([doc_ids[pieces[p][0]] for p in row])
        starts.append([pieces[p][1] for p in row])
    offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * length)
    matrices = [pa.ListArray.from_arrays(offsets, pa.array(m.reshape(-1))) for m in (ids, positions)]
    lists = [pa.array(ends, pa.list_(pa.int32())), pa.array(owners, pa.list_(pa.int64())), pa.array(starts, pa.list_(pa.int32()))]
    return pa.RecordBatch.from_arrays([*matrices, *lists], ["input_ids", "position_ids", "cu_seqlens", "doc_ids", "doc_starts"])


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file)}


def pack_documents(docs: DataFrame, ranks: dict[bytes, int], length: int = 2048) -> DataFrame:
    """Rows of ``length`` token ids that hold all texts of ``docs (doc_id, text)``.

    Each document's tokens are followed by an end token, whose id is the number of ranks;
    the same id fills the unused end of a row. ``cu_seqlens`` are the bounds of the row's
    segments from 0 to its last used position, and ``position_ids`` start again at 0 in each.
    Segment i holds document ``doc_ids[i]`` from its token ``doc_starts[i]`` on. A null or
    empty text is just its end token. Repeated rows are packed as often as they occur.
    """
    end = len(ranks)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                tokens = [np.array([*encoding.encode_ordinary(t or ""), end], np.int32) for t in part.column(1).to_pylist()]
                yield pack_rows(tokens, part.column(0).to_pylist(), length, end)

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(scan, PACKED)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as packed training rows."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks)
