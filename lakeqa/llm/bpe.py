"""Byte-level BPE encoding and decoding with a published tokenizer file.

New words of a batch are encoded together through an index of pair occurrences: every
adjacent pair that has a merge rank maps to all its positions in the batch. The active
ranks are applied from the lowest up, and each merge only touches the entries of its two
neighbours. Merges never cross words, so the batch gives the same tokens as word by word.
Encoded words are remembered for the task, since most words of a text have been seen.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words remembered by a task, each of at most LONG characters: at most about 110 MB. And words merged together.
REMEMBERED = 350_000
LONG = 40
TOGETHER = 5_000
#: Texts encoded at a time; their ids are handed on before the next ones are encoded.
TEXTS = 250
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space is split as in PIECES; everything else stays together up to the next space.
CHUNKS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: The split rule of the published byte-level vocabularies.
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Stands between two words; no merge contains it.
BREAK = 0xFFFFFFFF


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Vocabulary:
    """Tables of a byte-level BPE tokenizer. Pairs are keyed as ``left << 32 | right``."""

    token_bytes: list[bytes]
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: list[int]
    specials: dict[str, int]
    words: dict[str, bytes] = field(default_factory=dict)

    @classmethod
    def parse(cls, content: str) -> Vocabulary:
        spec = json.loads(content)
        ids, merges = spec["model"]["vocab"], spec["model"]["merges"]
        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = byte_letters()
        token_bytes = [b""] * (max([*ids.values(), *specials.values()]) + 1)
        for token, i in ids.items():
            if token not in specials:
                token_bytes[i] = bytes(letters[c] for c in token)
        for token, i in specials.items():
            token_bytes[i] = token.encode()
        byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            byte_ids[byte] = ids[letter]
        split = [m.split(" ") if isinstance(m, str) else m for m in merges]
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in split], np.int64)
        ranks = np.argsort(pairs, kind="stable")
        return cls(token_bytes, byte_ids, pairs[ranks], ranks, [ids[a + b] for a, b in split], specials)

    def __post_init__(self) -> None:
        self.rank_of = dict(zip(self.pairs.tolist(), self.ranks.tolist()))
        self.pair_of = dict(zip(self.ranks.tolist(), self.pairs.tolist()))
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.specials, key=len, reverse=True))) + ")") if self.specials else None


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """Token ids of each word as in ``encode_batch``, by the pair occurrence index described above."""
    data = np.frombuffer(b"".join(words), np.uint8)
    sizes = np.array([len(w) for w in words])
    at = np.arange(len(data)) + np.repeat(np.arange(1, len(words) + 1), sizes)
    symbols = np.full(len(data) + len(words) + 1, BREAK, np.int64)
    symbols[at] = vocabulary.byte_ids[data]

    keys = np.where((symbols[:-1] != BREAK) & (symbols[1:] != BREAK), symbols[:-1] << 32 | symbols[1:], -1)
    found = np.searchsorted(vocabulary.pairs, keys).clip(max=len(vocabulary.pairs) - 1)
    places = np.flatnonzero(vocabulary.pairs[found] == keys)
    rank = vocabulary.ranks[found[places]]
    order = np.argsort(rank, kind="stable")
    active, starts = np.unique(rank[order], return_index=True)
    lists = np.split(places[order], starts[1:])
    index = {r: p.tolist() for r, p in zip(active.tolist(), lists)}

    symbol = symbols.tolist()
    after, before = list(range(1, len(symbol) + 1)), list(range(-1, len(symbol) - 1))
    rank_of, heap = vocabulary.rank_of, active.tolist()
    while heap:
        rank = heapq.heappop(heap)
        pair, new = vocabulary.pair_of[rank], vocabulary.merged[rank]
        left, right = pair >> 32, pair & BREAK
        positions = index.pop(rank)
        if left == right:
            positions.sort()
        for i in positions:
            j = after[i]
            if symbol[i] != left or symbol[j] != right:
                continue
            symbol[i], symbol[j] = new, -1
            h, k = before[i], after[j]
            after[i], before[k] = k, i
            following = rank_of.get(symbol[h] << 32 | new)
            if following is not None:
                if following not in index:
                    index[following] = []
                    heapq.heappush(heap, following)
                index[following].append(h)
            following = rank_of.get(new << 32 | symbol[k])
            if following is not None:
                if following not in index:
                    index[following] = []
                    heapq.heappush(heap, following)
                index[following].append(i)
    result = np.array(symbol)
    result = result[result >= 0]
    breaks = np.flatnonzero(result == BREAK)
    ends = (4 * (breaks - np.arange(len(breaks)))).tolist()
    ids = result[result != BREAK].astype("<u4").tobytes()
    return [ids[a:b] for a, b in zip(ends[:-1], ends[1:])]


def encode_batch(texts: list[str | None], vocabulary: Vocabulary) -> list[bytes]:
    """Each text's token ids as little-endian unsigned 32-bit integers; none for null."""
    chunked: list[list[str]] = []
    for text in texts:
        parts = vocabulary.special_pattern.split(text or "") if vocabulary.special_pattern else [text or ""]
        chunks = CHUNKS.findall(parts[0])
        for special, part in zip(parts[1::2], parts[2::2]):
            chunks.append(special)
            chunks += CHUNKS.findall(part)
        chunked.append(chunks)
    known = vocabulary.words
    if len(known) > REMEMBERED:
        # The words met first are the frequent ones.
        for word in list(known)[REMEMBERED // 2 :]:
            del known[word]
    if not known:
        known.update({s: np.array([i], "<u4").tobytes() for s, i in vocabulary.specials.items()})
    new = list({c for chunks in chunked for c in chunks if c not in known})
    if new:
        pieces = [PIECES.findall(c) for c in new]
        unseen = list({p for found in pieces for p in found if p not in known})
        for at in range(0, len(unseen), TOGETHER):
            part = unseen[at : at + TOGETHER]
            known.update(zip(part, merge_words([p.encode() for p in part], vocabulary)))
        for chunk, found in zip(new, pieces):
            if len(found) > 1:
                known[chunk] = b"".join(map(known.__getitem__, found))
        long = [w for w in {*new, *unseen} if len(w) > LONG and w not in vocabulary.specials]
    else:
        long = []
    ids = [b"".join(map(known.__getitem__, chunks)) for chunks in chunked]
    for word in long:
        del known[word]
    return ids


def decode_one(ids: bytes | None, vocabulary: Vocabulary) -> str | None:
    if ids is None:
        return None
    return b"".join(map(vocabulary.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


_vocabularies: dict[int, Vocabulary] = {}


def _loaded(content: str) -> Vocabulary:
    """The vocabulary parsed once per worker process."""
    key = hash(content)
    if key not in _vocabularies:
        _vocabularies[key] = Vocabulary.parse(content)
    return _vocabularies[key]


def encode_batches(batches: Iterator[pa.Array], content: str) -> Iterator[pa.Array]:
    """Token ids of the texts of one task, some texts at a time, for the tokenizer file's ``content``.

    Workers live on for other stages, which need the memory too, so what a task has gathered goes
    with it. The next one soon knows the frequent words again.
    """
    vocabulary = _loaded(content)
    for batch in batches:
        for at in range(0, max(1, len(batch)), TEXTS):
            yield pa.array(encode_batch(batch.slice(at, TEXTS).to_pylist(), vocabulary), pa.binary())
        del batch
        pa.default_memory_pool().release_unused()
    vocabulary.words.clear()


class ByteBpe:
    """Column functions of the tokenizer stored at ``path``, a file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.content = file.read()

    def encode(self, text: Column) -> Column:
        """Token ids of the whole text as binary: little-endian unsigned 32-bit integers.

        The texts of special tokens become those tokens. A null or empty text has none.
        """
        content = self.content

        @F.arrow_udf("binary")
        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return encode_batches(batches, content)

        return run.asNondeterministic()(text)  # so that Spark never repeats the work where the ids are used twice

    def decode(self, ids: Column) -> Column:
        """The text of token ids given as by ``encode``; null for null."""
        content = self.content

        @F.arrow_udf("string")
        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield pa.array([decode_one(x, _loaded(content)) for x in batch.to_pylist()], pa.string())

        return run(ids)


def token_round_trip(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``docs (doc_id, text)``."""
    encoded = docs.select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))
    return encoded.select("doc_id", "ids", tokenizer.decode(F.col("ids")).alias("decoded"))


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document: their number and digests of the ids and of the decoded text."""
    tokenizer = ByteBpe(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    done = token_round_trip(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer)
    return done.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
