"""Find licence notices in texts by an exact set-similarity join with templates.

Texts are cut into overlapping blocks of words, and a block matches a template when it
holds at least a given share of the template's distinct words. All words are put into one
order, by how many documents of the corpus hold them, rarest first. A block that lacks
every one of a template's first few words in that order cannot reach the share any more, so
only blocks found under those words are looked at (prefix filter). Blocks with too few
words (length filter), or with too few words left after the first one in common (positional
filter), go next, and what is left is compared in full. No match is missed.

The templates are a short list that every task gets; texts are read where they lie.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeqa.llm.license_texts import NOTICES, PHRASES
from lakeqa.llm.words import each_text, words_of


@dataclass(frozen=True)
class Template:
    """``share`` percent of the distinct words of ``text`` must be in a block; a phrase's words must all follow each other."""

    label: str
    text: str
    share: int = 85
    phrase: bool = False


TEMPLATES = tuple([Template(label, text, 100, True) for label, text in PHRASES] + [Template(label, text) for label, text in NOTICES])

PLACE = pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int64()), ("words", pa.int64()), ("share", pa.float64())])


class TemplateIndex:
    """Templates under the words that a matching block must hold at least one of."""

    def __init__(self, templates: tuple[Template, ...], documents: dict[bytes, int]):
        sequences = [words_of(t.text.encode()) for t in templates]
        order = sorted({w for s in sequences for w in s}, key=lambda w: (documents.get(w, 0), w))
        self.rank = {w: i for i, w in enumerate(order)}
        self.templates = templates
        self.sequences = [[self.rank[w] for w in s] for s in sequences]
        self.sets = [sorted(set(s)) for s in self.sequences]
        self.need = [max(1, -(-len(s) * t.share // 100)) for s, t in zip(self.sets, templates)]
        #: For each block length, the templates and the place in them of each word of their prefixes.
        self.prefixes: dict[int, dict[int, list[tuple[int, int]]]] = {}
        for n, (sequence, words, need) in enumerate(zip(self.sequences, self.sets, self.need)):
            if not words:
                continue
            step = 1 << (len(sequence) - 1).bit_length()
            for place, word in enumerate(words[: len(words) - need + 1]):
                self.prefixes.setdefault(step, {}).setdefault(word, []).append((n, place))

    def places(self, words: list[bytes]) -> list[dict]:
        """Every block that matches a template, and every place of a phrase, in a text's words."""
        rank = self.rank
        known = [(at, rank[w]) for at, w in enumerate(words) if w in rank]
        found = []
        for step, prefix in self.prefixes.items():
            # Blocks of two steps start at every step, so any run of one step lies within a block.
            blocks = {b for at, word in known if word in prefix for b in (at // step, at // step - 1) if b >= 0}
            for block in sorted(blocks):
                start = block * step
                here = known[bisect_left(known, (start, -1)) : bisect_left(known, (start + 2 * step, -1))]
                held = sorted({word for _, word in here})
                for n in self._candidates(held, prefix):
                    common = len(set(held).intersection(self.sets[n]))
                    if common < self.need[n]:
                        continue
                    template = self.templates[n]
                    if template.phrase:
                        found += [self._place(n, at, len(self.sequences[n]), 1.0) for at in self._runs(here, self.sequences[n]) if at < start + step]
                    else:
                        found.append(self._place(n, start, min(2 * step, len(words) - start), common / len(self.sets[n])))
        return sorted(found, key=lambda p: (p["start"], p["label"], p["words"]))

    def _candidates(self, held: list[int], prefix: dict[int, list[tuple[int, int]]]) -> set[int]:
        seen, candidates = set(), set()
        for at, word in enumerate(held):
            for n, place in prefix.get(word, ()):
                if n not in seen:  # the first word in common: at most the words after it can be common too
                    seen.add(n)
                    if len(held) >= self.need[n] and min(len(held) - at, len(self.sets[n]) - place) >= self.need[n]:
                        candidates.add(n)
        return candidates

    @staticmethod
    def _runs(here: list[tuple[int, int]], sequence: list[int]) -> list[int]:
        size = len(sequence)
        return [
            here[i][0]
            for i in range(len(here) - size + 1)
            if here[i + size - 1][0] == here[i][0] + size - 1 and [word for _, word in here[i : i + size]] == sequence
        ]

    def _place(self, n: int, start: int, words: int, share: float) -> dict:
        template = self.templates[n]
        return {"label": template.label, "phrase": template.phrase, "start": start, "words": words, "share": share}


def documents_with(texts: DataFrame, words: frozenset[bytes]) -> dict[bytes, int]:
    """How many rows of ``texts (text)`` hold each of ``words``, which are few."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in each_text(batch.column(0)):
                found.update(words.intersection(words_of(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    counts = texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(row["word"]): row["n"] for row in counts.collect()}


def license_places(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """``doc_id, n_words, places`` for each row of ``docs (doc_id, text)``.

    ``places`` holds every place of a phrase and every block that matches a notice, by their
    first word (from 0): ``label, phrase, start, words, share``, where ``share`` is the part of
    the template's words found. Neighbouring blocks overlap, so a notice can match in two. A
    null or empty text has no words and no places; repeated rows are each looked at; other
    columns are ignored.
    """
    vocabulary = frozenset(w for t in templates for w in words_of(t.text.encode()))
    index = TemplateIndex(templates, documents_with(docs, vocabulary))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, places = [], []
            for text in each_text(batch.column(1)):
                words = words_of(text)
                sizes.append(len(words))
                places.append(index.places(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(places, pa.list_(PLACE))], ["doc_id", "n_words", "places"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    place = "array<struct<label:string,phrase:boolean,start:long,words:long,share:double>>"
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, n_words long, places {place}")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in every document: where their phrases stand, and all labels found."""
    found = license_places(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    phrases = F.filter("places", lambda p: p["phrase"])
    starts = F.transform(phrases, lambda p: p["start"])

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"),
    )
