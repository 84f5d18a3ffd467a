"""From raw documents to token ids, each stage on what the one before has kept.

Stages: keep documents in a language that is recognised, drop lines that repeat across
documents, keep one document of each group of near copies, repeat the smaller sources
towards their target weights, and encode the texts. ``run`` writes every stage's result
as Parquet in the session's shared folder and reads it again for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeqa.broadcasting import broadcast_if_small
from lakeqa.llm.bpe import ByteBpe
from lakeqa.llm.components import saved
from lakeqa.llm.language import accepted, learn_languages, predict_language
from lakeqa.llm.mixing import mix_sources
from lakeqa.llm.near_documents import near_document_groups
from lakeqa.llm.repeated_lines import drop_repeated_lines
from lakeqa.workspace import fresh_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; the models learn from the labels of ``docs``."""
    samples, margins = learn_languages(docs)
    judged = docs.select(F.struct(*docs.columns).alias("doc"), predict_language(F.col("text"), samples).alias("found"))
    return judged.where(accepted(F.col("found"), margins)).select("doc.*")


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the lines that an earlier document has; documents left with only white space go."""
    left = drop_repeated_lines(docs).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"(?U)\S"))
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    gone = saved(near_document_groups(docs).where("not kept").select("doc_id"))
    return docs.join(broadcast_if_small(gone), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of smaller sources partly twice, by their target weights and in mix order."""
    # A block has one place; the hash lets a large one be sorted in several tasks.
    return mix_sources(docs).orderBy("place", F.xxhash64("doc_id", "text")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    tokenizer = ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = docs.select("doc_id", "source", tokenizer.encode(F.col("text")).alias("token_ids"))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_lines),
    ("near_copies", keep_one_of_each_group),
    ("mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
