"""Running totals over the message stream, and an index kept current from them.

The aggregation state lives in the streaming checkpoint (Spark's state store), so a
restart continues the totals without counting a record twice. There is no window and
no watermark: totals cover all time and a late record updates its own group whenever
it arrives. Each micro-batch emits only the groups it changed (update mode), and
``foreachBatch`` folds them into a versioned table, so readers always see a complete
and consistent set of totals. Re-running a batch after a failure writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeqa.functions.embedding import HashingEmbedder
from lakeqa.functions.text import sales_sentence
from lakeqa.operators.aggregation import category_rows_and_totals, daily_category_sales
from lakeqa.operators.arrivals import hourly_health
from lakeqa.operators.cleaning import to_silver
from lakeqa.operators.messages import to_bronze
from lakeqa.schemas import TOPIC
from lakeqa.sources.versioned import upsert


def _start(agg: DataFrame, sink, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_category_totals(
    records: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None, topic: str | None = TOPIC
) -> StreamingQuery:
    """Keep ``category, rows, total_sales`` current in the versioned table at ``out_root``."""
    agg = category_rows_and_totals(to_silver(to_bronze(records, topic)))

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, out_root, ["category"])

    return _start(agg, sink, checkpoint, trigger)


def start_daily_category_sales(
    records: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None, topic: str | None = TOPIC
) -> StreamingQuery:
    """Keep ``date, category, rows, total_sales`` current; a null date is its own group."""
    agg = daily_category_sales(to_silver(to_bronze(records, topic)))

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, out_root, ["date", "category"])

    return _start(agg, sink, checkpoint, trigger)


def start_topic_health(
    records: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None, topic: str | None = TOPIC
) -> StreamingQuery:
    """Keep ``hourly_health`` current; a record counts in its hour however late it is read."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, out_root, ["hour"])

    return _start(hourly_health(records, topic), sink, checkpoint, trigger)


def start_index_refresh(
    records: DataFrame,
    index_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    embedder=None,
    topic: str | None = TOPIC,
) -> StreamingQuery:
    """After each batch, re-embed the sentence of every category whose total changed.

    Entries of other categories stay as they are and none is deleted; each batch
    commits a new index version, so questions never see a half-updated index.
    """
    emb = embedder or HashingEmbedder()
    agg = category_rows_and_totals(to_silver(to_bronze(records, topic)))

    def sink(batch: DataFrame, batch_id: int) -> None:
        text = sales_sentence(F.col("category"), F.col("total_sales"))
        entries = batch.select(F.col("category").alias("doc_id"), text.alias("text")).withColumn(
            "embedding", emb.embed(F.col("text"))
        )
        upsert(entries, index_root, ["doc_id"])

    return _start(agg, sink, checkpoint, trigger)
