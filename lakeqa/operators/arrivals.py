"""Reports by when messages reached the broker, beside when their sales took place.

Days of arrival are UTC dates whatever the session's time zone. What counts for Gold after a
day's refresh is only the arrival, never the event time in the payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeqa.functions.payload import decode_text, parse_transaction
from lakeqa.functions.text import silver_category
from lakeqa.operators.cleaning import is_complete, revenue, to_silver
from lakeqa.operators.messages import on_topic, parse_payloads
from lakeqa.schemas import TOPIC, TRANSACTION_COLUMNS
from lakeqa.workspace import shared_root

ARRIVED = "arrived"


def utc_date(instant: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def with_arrival(messages: DataFrame, topic: str | None = TOPIC) -> DataFrame:
    """Bronze rows with ``arrived``, the broker's time of the message."""
    return parse_payloads(messages.withColumn(ARRIVED, F.col("timestamp")), (ARRIVED,), topic)


def refresh_history(messages: DataFrame, topic: str | None = TOPIC) -> DataFrame:
    """``refresh_date, category, rows, total_sales``: Gold after each day's refresh.

    A refresh runs at the end of every day on which a message arrived and covers all messages
    up to then. A category appears from its first clean row on, also on days without a sale.

    Messages are read once, into one row per day and category. Running sums over these give
    each category's Gold from one day with sales to the next, and the days between are filled in.
    """
    bronze = with_arrival(messages, topic)
    day, category = utc_date(F.col(ARRIVED)).alias("day"), F.when(is_complete(), silver_category(F.col("category"))).alias("category")
    shared_root(messages.sparkSession)
    daily = bronze.groupBy(day, category).agg(F.count("*").alias("rows"), F.sum(revenue()).alias("sales")).checkpoint()

    # One row per day, so the window over all of them stays small.
    days = daily.select("day").distinct().withColumn("number", F.row_number().over(Window.orderBy("day")))
    sold = daily.where("category is not null").join(F.broadcast(days), "day")
    by_day = Window.partitionBy("category").orderBy("number")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    spans = sold.select(
        "category",
        F.sum("rows").over(so_far).alias("rows"),
        F.sum("sales").over(so_far).alias("total_sales"),
        "number",
        F.lead("number").over(by_day).alias("next"),
    )
    last = days.agg(F.max("number").alias("last")).first()["last"] or 0
    until = F.coalesce(F.col("next") - 1, F.lit(last))
    filled = spans.select("category", "rows", "total_sales", F.explode(F.sequence("number", until)).alias("number"))
    return filled.join(F.broadcast(days), "number").select(F.col("day").alias("refresh_date"), "category", "rows", "total_sales")


def late_arrivals(messages: DataFrame, topic: str | None = TOPIC) -> DataFrame:
    """``date, rows, late_rows, total_sales, late_sales, last_arrival`` per event date.

    A Silver row is late if its message arrived on a later day than its date. No message is
    too late to count; rows without a readable date are left out.
    """
    silver = to_silver(with_arrival(messages, topic), (ARRIVED,)).where("date is not null")
    late = utc_date(F.col(ARRIVED)) > F.col("date")
    return silver.groupBy("date").agg(
        F.count("*").alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.sum(revenue()).alias("total_sales"),
        F.coalesce(F.sum(F.when(late, revenue())), F.lit(0.0)).alias("late_sales"),
        F.max(ARRIVED).alias("last_arrival"),
    )


def hourly_health(messages: DataFrame, topic: str | None = TOPIC) -> DataFrame:
    """``hour, messages, unparsed, incomplete`` for every hour in which a message arrived.

    ``hour`` counts the hours since 1970. ``unparsed`` messages are not one JSON object, and
    ``incomplete`` ones are, but cleaning drops their row. Works on streams too.
    """
    source = messages if topic is None else on_topic(messages, topic)
    hour = F.floor(F.unix_seconds("timestamp") / 3600).cast("long").alias("hour")
    # Out of a generator, so that all three counts share one parse.
    sales = source.select(hour, F.inline(F.array(F.struct(parse_transaction(decode_text(F.col("value"))).alias("sale")))))
    complete = is_complete([f"sale.{c}" for c in TRANSACTION_COLUMNS], "sale.price")
    return sales.groupBy("hour").agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("sale").isNull()).alias("unparsed"),
        F.count_if(F.col("sale").isNotNull() & ~complete).alias("incomplete"),
    )


def with_silent_hours(health: DataFrame) -> DataFrame:
    """``hourly_health`` with zeros for the hours without a message in between, and hours as their start."""
    span = health.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    hours = span.select(F.explode(F.sequence("first", "last")).alias("hour"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("messages", "unparsed", "incomplete")]
    return hours.join(health, "hour", "left").select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), *counts)
