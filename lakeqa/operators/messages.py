"""Operators over message records: decode, parse, validate and publish.

A message record carries ``value`` (the payload bytes) plus where it sits in the
topic (``topic, partition, offset``) and the broker's append time. Bronze keeps only
the six parsed fields; the reports below keep the position so a record can be found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeqa.functions.payload import (
    decode_text,
    encode_transaction,
    is_one_object,
    parse_transaction,
    parse_transaction_text,
)
from lakeqa.schemas import TOPIC, TRANSACTION, TRANSACTION_COLUMNS


def on_topic(messages: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Records of one topic; the predicate reaches the scan."""
    return messages.filter(F.col("topic") == topic)


def decode_payloads(messages: DataFrame, topic: str = TOPIC) -> DataFrame:
    """``partition, offset, text``: each payload decoded as UTF-8, invalid bytes as U+FFFD."""
    return on_topic(messages, topic).select("partition", "offset", decode_text(F.col("value")).alias("text"))


def parse_payloads(messages: DataFrame, keep: tuple[str, ...] = (), topic: str | None = TOPIC) -> DataFrame:
    """The six transaction fields of every record, never dropping one.

    ``keep`` names record columns to carry along (such as ``partition, offset``).
    A payload that is not one JSON object gives six nulls; ``topic=None`` skips the
    topic filter for sources that carry no topic column.
    """
    source = on_topic(messages, topic) if topic is not None else messages
    parsed = parse_transaction(decode_text(F.col("value")))
    # Flatten through a generator: filters on the fields (such as completeness) then stay
    # above it instead of being pushed down with the parse copied into them.
    whole = F.coalesce(parsed, F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in TRANSACTION.fields]))
    return source.select(*keep, F.inline(F.array(whole)))


def to_bronze(messages: DataFrame, topic: str | None = TOPIC) -> DataFrame:
    """Bronze rows: one parsed six-field row per record."""
    return parse_payloads(messages, (), topic)


def unparsed_messages(messages: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Records whose payload is not one JSON object; Bronze still holds a null row for each."""
    return on_topic(messages, topic).filter(~is_one_object(decode_text(F.col("value")))).select(
        "partition", "offset", "timestamp", "value"
    )


def type_mismatches(messages: DataFrame, topic: str = TOPIC) -> DataFrame:
    """``partition, offset, field`` for each key present with a value that parsing turns to null."""
    text = decode_text(F.col("value"))
    pair = F.struct(parse_transaction(text).alias("typed"), parse_transaction_text(text).alias("raw"))

    def mismatched(p: Column) -> Column:
        checks = [
            F.when(p["raw"][c].isNotNull() & p["typed"][c].isNull(), F.lit(c)) for c in TRANSACTION_COLUMNS
        ]
        return F.filter(F.array(*checks), lambda f: f.isNotNull())

    # Both parses are bound once per row; the generator emits one row per bad field.
    fields = F.transform(F.array(pair), mismatched).getItem(0)
    return on_topic(messages, topic).select("partition", "offset", F.explode(fields).alias("field"))


def repeated_payloads(messages: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Payloads that reached the topic more than once, byte for byte.

    One aggregate keyed by the payload bytes; a hot payload costs one partial row per
    task before the exchange.
    """
    return (
        on_topic(messages, topic)
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .filter(F.col("copies") >= 2)
    )


def publish_rows(bronze: DataFrame) -> DataFrame:
    """``key, value`` messages for a table of transactions: unkeyed, one JSON object each."""
    return bronze.select(F.lit(None).cast("binary").alias("key"), encode_transaction().alias("value"))


# Equivalent SQL (DuckDB) for the grouping report.
REPEATED_PAYLOADS_SQL = (
    "SELECT value, count(*) AS copies, min(timestamp) AS first_seen, max(timestamp) AS last_seen"
    " FROM messages WHERE topic = 'transactions' GROUP BY value HAVING count(*) >= 2"
)
