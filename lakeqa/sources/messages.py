"""The message stream: read records of a topic, and publish rows as messages.

With a broker, records come from the Kafka source (``format="kafka"``), which needs
Spark's Kafka package on the classpath. Without one, the same record columns are read
from files: ``parquet`` for exported records with the full record schema, or ``text``
for JSON-lines files where every line is one payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeqa.schemas import MESSAGE, TOPIC


def message_stream(
    spark: SparkSession,
    *,
    fmt: str = "kafka",
    path: str | None = None,
    servers: str | None = None,
    topic: str = TOPIC,
    starting_offsets: str = "latest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A streaming DataFrame of records with at least ``value`` (binary) and ``topic``.

    ``starting_offsets`` applies to a first start of the broker source; a restart
    resumes from the checkpoint. File sources read what is already there, then new files.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
        )
        return reader.options(**opts).load()
    if fmt == "text":
        lines = spark.readStream.format("text").options(**opts).load(path)
        return lines.select(F.col("value").cast("binary").alias("value"), F.lit(topic).alias("topic"))
    return spark.readStream.format(fmt).schema(MESSAGE).options(**opts).load(path)


def publish(
    messages: DataFrame,
    *,
    fmt: str = "kafka",
    path: str | None = None,
    servers: str | None = None,
    topic: str = TOPIC,
) -> None:
    """Send ``key, value`` rows to the topic, or append them as text lines without a broker."""
    if fmt == "kafka":
        messages.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers).option(
            "topic", topic
        ).save()
        return
    messages.select(F.col("value").cast("string").alias("value")).write.mode("append").text(path)
