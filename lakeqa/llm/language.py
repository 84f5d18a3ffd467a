"""Language identification by compression.

Each language gets a Zstandard compressor whose raw-content dictionary holds text of
that language. Text compresses best with the dictionary of its own language, since its
words and endings are already there.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
LEVEL = 6
#: Bytes compressed at a time, so that in long texts too the dictionary is what counts.
BLOCK = 4096
#: Follows every text: Zstandard stores very short input as it is, whatever the dictionary.
PADDING = bytes(256)
#: Text lengths with a margin of their own, each twice the one before.
LENGTH_CLASSES = 10
#: Left out before compressing: they say nothing about the language.
NOT_TEXT = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalpha() and b != 0x27)
LETTER = regex.compile(r"\p{L}")


def _plain(text: str) -> bytes:
    return text.lower().encode().translate(None, NOT_TEXT)


def learn_languages(labelled: DataFrame, docs_per_language: int = 200, chars_per_doc: int = 2000, size: int = 1 << 16) -> tuple[dict[str, bytes], dict[str, list[float]]]:
    """Dictionary content and least margins of each language, from rows ``(doc_id, text, lang)`` with a label.

    The sample is bounded: at most ``docs_per_language`` documents, the first
    ``chars_per_doc`` characters of each and ``size`` bytes in all per language. Documents
    are taken in the order of a hash of their id. Languages with more documents come first.
    Every fifth document stays out of the dictionaries and sets the margins.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = labelled.where("lang is not null and text is not null")
    sizes = known.groupBy("lang").count()
    chosen = known.select("lang", "doc_id").withColumn("place", F.row_number().over(order)).where(F.col("place") <= docs_per_language)
    rows = (
        known.select("doc_id", "lang", F.substring("text", 1, max(chars_per_doc, BLOCK)).alias("piece"))
        .join(F.broadcast(chosen), ["lang", "doc_id"])
        .join(F.broadcast(sizes), "lang")
        .orderBy(F.desc("count"), "lang", "place", "piece")
        .collect()
    )
    pieces: dict[str, list[bytes]] = {}
    for row in rows:
        if row["place"] % 5:
            pieces.setdefault(row["lang"], []).append(_plain(row["piece"][:chars_per_doc]))
    samples = {lang: b"\n".join(found)[:size] for lang, found in pieces.items()}
    # A copy of what a dictionary holds would lead by far more than other texts do.
    spare = [(r["lang"], r["piece"]) for r in rows if r["place"] % 5 == 0 and _plain(r["piece"])[:200] not in samples[r["lang"]]]
    return samples, _least_margins(labelled.sparkSession, samples, spare)


def language_samples(labelled: DataFrame) -> dict[str, bytes]:
    """Only the dictionary content that ``learn_languages`` finds."""
    return learn_languages(labelled)[0]


def _length_class(n_bytes: Column) -> Column:
    """0 for up to 15 bytes, then one more for each doubling, up to the length of a block."""
    return F.least(F.greatest(F.floor(F.log2(F.greatest(n_bytes, F.lit(1)))) - 3, F.lit(0)), F.lit(LENGTH_CLASSES - 1)).cast("int")


def _least_margins(spark: SparkSession, samples: dict[str, bytes], spare: list[tuple[str, str]]) -> dict[str, list[float]]:
    """For each language the least score of a clear text, by length class.

    That is a third of what three quarters of the pieces of that length reach which are cut
    from ``spare``, texts with their language. Where a language has no such piece, the
    lowest margin of the others counts, or else that of the next shorter class.
    """
    cuts = []
    for lang, text in spare:
        for n in (12 << k for k in range(LENGTH_CLASSES)):
            starts = range(0, len(text) - n + 1, max(n, len(text) // 4))
            cuts += [(lang, text[at : at + n]) for at in starts]
    found: dict[tuple[str, int], float] = {}
    if cuts:
        judged = spark.createDataFrame(cuts, "lang string, piece string").select("lang", predict_language(F.col("piece"), samples).alias("found"))
        lead = F.when(F.col("found.lang") == F.col("lang"), F.col("found.score")).otherwise(-F.col("found.score"))
        reached = judged.groupBy("lang", _length_class(F.col("found.n_bytes")).alias("length")).agg(F.percentile(lead, 0.25).alias("lead"))
        found = {(r["lang"], r["length"]): max(r["lead"], 0.0) / 3 for r in reached.collect()}
    margins: dict[str, list[float]] = {lang: [] for lang in samples}
    for length in range(LENGTH_CLASSES):
        lowest = min((m for (_, n), m in found.items() if n == length), default=None)
        for lang, known in margins.items():
            known.append(found.get((lang, length), lowest if lowest is not None else (known or [0.0])[-1]))
    return margins


def predict_language(text: Column, samples: dict[str, bytes]) -> Column:
    """``struct<lang, score, n_bytes>`` for each whole text.

    ``score`` is how much smaller, from 0 to 1, the text gets with the best dictionary than
    with the second best, or than with none if there is only one. ``n_bytes`` is the length
    of what was compressed. A null text, or one without a letter, is ``und`` with score 0.
    Equal sizes go to the language that comes first in ``samples``.
    """

    def compressors() -> list[zstandard.ZstdCompressor]:
        out = []
        for content in samples.values():
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            out.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False))
        if len(out) == 1:
            out.append(zstandard.ZstdCompressor(level=LEVEL, write_content_size=False))
        return out

    def judge(text: str | None, models: list[zstandard.ZstdCompressor]) -> tuple[str, float, int]:
        if not samples or text is None or not LETTER.search(text):
            return UNDETERMINED, 0.0, 0
        data = _plain(text)
        blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
        blocks[-1] += PADDING
        sizes = [sum(len(c.compress(b)) for b in blocks) for c in models]
        names = list(samples)
        best = min(sizes[: len(names)])
        others = sizes[: sizes.index(best)] + sizes[sizes.index(best) + 1 :]
        return names[sizes.index(best)], max(0.0, 1 - best / min(others)), len(data)

    @F.arrow_udf("lang string, score double, n_bytes long")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        models = compressors()
        for batch in batches:
            lang, score, n_bytes = zip(*(judge(t.as_py(), models) for t in batch)) if len(batch) else ((), (), ())
            yield pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(n_bytes, pa.int64())], ["lang", "score", "n_bytes"])
            # Workers live on for other stages, which need the memory too.
            del batch
            pa.default_memory_pool().release_unused()

    return predict(text)


def accepted(prediction: Column, margins: dict[str, list[float]]) -> Column:
    """Whether a prediction stands: its score reaches the margin of its language and text length.

    A tie never stands, however short the text.
    """
    least = F.lit(0.0)
    for lang, by_length in margins.items():
        own = F.get(F.array(*map(F.lit, by_length)), _length_class(prediction["n_bytes"]))
        least = F.when(prediction["lang"] == lang, own).otherwise(least)
    return (prediction["lang"] != UNDETERMINED) & (prediction["score"] > 0) & (prediction["score"] >= least)


def held_out(doc_id: Column) -> Column:
    """A third of all ids, which no model learns from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def identify_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of two thirds of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    samples, margins = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    out = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict_language(F.col("text"), samples).alias("found"))
    return out.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", accepted(F.col("found"), margins).alias("accepted"))
