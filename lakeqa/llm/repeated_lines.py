"""Remove lines that repeat across documents, keeping each in one document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeqa.broadcasting import broadcast_if_small
from lakeqa.workspace import fresh_dir

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LAST_ID = 2**63 - 1

#: The result of ``line_dedup`` as plain SQL, for tables small enough to compare whole keys.
LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
    FROM documents
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), repeated AS (
    SELECT key, min(doc_id) AS first_doc FROM keyed
    WHERE length(key) >= 10 GROUP BY key HAVING count(DISTINCT doc_id) >= 2
)
SELECT doc_id, count(*) AS n_lines, count(first_doc) FILTER (doc_id <> first_doc) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (first_doc IS NULL OR doc_id = first_doc), '')) AS kept_sha256
FROM keyed LEFT JOIN repeated USING (key) GROUP BY doc_id
"""


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_repeated_lines(docs: DataFrame, min_docs: int = 2, min_chars: int = 10) -> DataFrame:
    """``docs`` with ``text`` freed of repeated lines, plus ``n_lines`` and ``n_dropped``.

    Lines are compared without white space at their ends and with A-Z as a-z. A line of
    at least ``min_chars`` characters that stands in at least ``min_docs`` documents stays
    only in the document with the smallest ``doc_id``; there all its copies stay. Other
    lines keep their place. A null or empty text is one empty line. Rows with one doc_id
    are one document; rows without one form a single last document. All other columns
    pass through, and ``n_lines`` and ``n_dropped`` replace input columns of that name.

    Texts are hashed line by line; only hashes, ids and positions are grouped and joined,
    and texts move once, to meet the positions of their dropped lines.
    """
    packed = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"),
        F.xxhash64("text").alias("version"),
    )
    lines = packed.select("id", "version", F.posexplode(_lines(F.col("doc.text"))).alias("pos", "line"))
    key = F.translate(F.btrim("line", F.lit(WHITE_SPACE)), UPPER, LOWER)
    lines = lines.select("id", "version", "pos", key.alias("key")).where(F.char_length("key") >= min_chars)
    # 96 bits: among 10^13 different lines a chance meeting of two is still unlikely.
    lines = lines.select("id", "version", "pos", F.xxhash64("key").alias("hash"), F.hash("key").alias("hash2"))
    repeated = (
        lines.groupBy("hash", "hash2")
        .agg(F.count_distinct("id").alias("docs"), F.min("id").alias("first"))
        .where(F.col("docs") >= min_docs)
    )
    # Written down, so that its size is known. Where it is too large to go to every task, both sides of
    # the join are dealt out anew, and adaptive execution can split a line that fills most of the corpus.
    path = fresh_dir(docs.sparkSession, "repeated-lines")
    repeated.write.parquet(path)
    repeated = broadcast_if_small(docs.sparkSession.read.parquet(path))
    dropped = (
        lines.join(repeated, ["hash", "hash2"])
        .where("id != first")
        .groupBy("id", "version")
        .agg(F.array_sort(F.collect_set("pos")).alias("gone"))
    )
    joined = packed.join(dropped, ["id", "version"], "left")
    all_lines, gone = _lines(F.col("doc.text")), F.col("gone")
    starts = F.concat(F.array(F.lit(0)), F.transform(gone, lambda p: p + 1))
    ends = F.concat(gone, F.array(F.size(all_lines)))
    spans = F.zip_with(starts, ends, lambda a, b: F.slice("lines", a + 1, b - a))
    out = joined.withColumn("lines", all_lines).select(
        "doc",
        F.size("lines").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_dropped"),
        F.when(gone.isNull(), F.coalesce("doc.text", F.lit(""))).otherwise(F.array_join(F.flatten(spans), "\n")).alias("text"),
    )
    kept = [F.col("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return out.select(*kept, F.col("n_lines").cast("long"), F.col("n_dropped").cast("long"))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many lines repeat earlier documents and a digest of the text without them."""
    docs = drop_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
