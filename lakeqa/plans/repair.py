"""Landing sales that an outage kept out of Bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeqa.operators.messages import to_bronze
from lakeqa.schemas import TOPIC, TRANSACTION, TRANSACTION_COLUMNS
from lakeqa.sources.bronze import add_rows, read_bronze


def lacking_rows(wanted: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``wanted`` that ``found`` has fewer copies of, as often as copies are missing.

    Both hold transactions; nulls equal each other, and so do NaN prices. Copies are counted on
    both sides in one aggregate, so a row that fills a third of the topic, such as the one of
    unreadable payloads, costs each task one partial count.
    """
    both = wanted.select(*TRANSACTION_COLUMNS, F.lit(1).alias("copies")).union(found.select(*TRANSACTION_COLUMNS, F.lit(-1)))
    lacking = both.groupBy(*TRANSACTION_COLUMNS).agg(F.sum("copies").alias("copies")).where("copies > 0")
    return lacking.select(*TRANSACTION_COLUMNS, F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("col")


def repair_bronze(spark: SparkSession, messages: DataFrame, bronze: str, topic: str | None = TOPIC) -> DataFrame:
    """Append to Bronze what ``messages`` holds and it lacks; returns the appended rows.

    Nothing needs to be known about the outage. Rows that are there stay untouched, and a second
    repair appends nothing. Stop the stream that lands the topic first, or it may land again what
    the repair has just added.
    """
    added = add_rows(lacking_rows(to_bronze(messages, topic), read_bronze(spark, bronze)), bronze)
    return spark.read.schema(TRANSACTION).parquet(added)
