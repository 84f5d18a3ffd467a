"""Find credentials in texts, scanning each distinct content once per version of the rules.

Every text is addressed by the SHA-256 of its content. A ledger remembers which contents
have been scanned with which rules and what was found. Only contents that the ledger lacks
are scanned, and findings are joined back to every document that has, or once had, that
content. All of it is plain DataFrame work.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeqa.sources.versioned import commit_version, committed
from lakeqa.workspace import fresh_dir

SCAN_PREFIX = "scan-"
SPANS = "array<struct<start:int,rule:int,end:int,kind:string>>"


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates; ``group`` of it must have at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}+"),
)
#: To be raised with every change of RULES, so that old contents are scanned again.
RULES_VERSION = 1


def content_address(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _spans(text: Column, rule: Rule, place: int) -> Column:
    """Spans of a rule's matches in code points.

    Spark returns matches without their positions. These follow from the lengths of the
    matches and of the pieces between them.
    """
    matches = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.char_length)
    checked = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.char_length)
    between = F.transform(F.split(text, rule.pattern, -1), F.char_length)

    def step(found: Column, match: Column) -> Column:
        start = found["at"] + match["gap"]
        end = start + match["length"]
        span = F.struct(start.alias("start"), F.lit(place).alias("rule"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.when(match["checked"] >= rule.least, F.concat(found["spans"], F.array(span))).otherwise(found["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    sized = F.arrays_zip(matches.alias("length"), checked.alias("checked"), F.slice(between, 1, F.size(matches)).alias("gap"))
    none = F.array().cast(SPANS)
    found = F.aggregate(sized, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)["spans"]
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES, version: int = RULES_VERSION) -> DataFrame:
    """New ledger rows ``blob, rules_version, spans`` for the contents of ``docs (text)``.

    One row per distinct content that ``ledger`` has no row of this ``version`` for; append
    them to the ledger. A null text counts as empty.
    """
    blobs = docs.select(content_address(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    if ledger is not None:
        blobs = blobs.join(ledger.where(F.col("rules_version") == version).select("blob"), "blob", "left_anti")
    distinct = blobs.groupBy("blob").agg(F.any_value("text").alias("text"))
    found = F.array_sort(F.concat(*(_spans(F.col("text"), rule, i) for i, rule in enumerate(rules))))
    return distinct.select("blob", F.lit(version).alias("rules_version"), found.alias("spans"))


def read_ledger(spark: SparkSession, path: str) -> DataFrame | None:
    """All complete scans saved at ``path``; None before the first."""
    scans = committed(spark, path, SCAN_PREFIX)
    return spark.read.parquet(*scans) if scans else None


def scan_into(docs: DataFrame, path: str, rules: tuple[Rule, ...] = RULES, version: int = RULES_VERSION) -> DataFrame:
    """Scan what the ledger saved at ``path`` lacks, add it there and return the whole ledger.

    A scan that fails adds nothing. Let one scan at a time write to a ledger, since two would
    both add the contents that are new to both.
    """
    commit_version(scan_unseen(docs, read_ledger(docs.sparkSession, path), rules, version), path, prefix=SCAN_PREFIX)
    return read_ledger(docs.sparkSession, path)


def findings(docs: DataFrame, ledger: DataFrame, version: int = RULES_VERSION) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs (doc_id, text)``, from the ledger.

    Spans are ordered by start, then by rule. ``spans`` is null for a content that has not
    been scanned with this version of the rules.
    """
    known = ledger.where(F.col("rules_version") == version).select("blob", "spans")
    return docs.select("doc_id", content_address(F.col("text")).alias("blob")).join(known, "blob", "left").drop("blob")


def secret_spans(spark: SparkSession, tables_dir: str, ledger: str | None = None) -> DataFrame:
    """Credentials in every document: counts by kind, all spans and their digest.

    ``ledger`` is the folder of a ledger to go on with; without one, a new ledger is begun and
    every content scanned.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = findings(docs, scan_into(docs, ledger or fresh_dir(spark, "secret-ledger")))
    counts = [F.size(F.array_remove(F.col("spans.kind"), rule.kind)) for rule in RULES]
    counts = [(F.size("spans") - others).cast("long").alias(f"n_{rule.kind}") for rule, others in zip(RULES, counts)]
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
