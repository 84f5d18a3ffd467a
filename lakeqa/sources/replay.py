"""Recorded messages replayed as a stream, in steps by the time the broker received them.

Each step becomes one micro-batch: its files are written aside and then appear to the stream
all at once, by renaming their folder.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeqa.schemas import MESSAGE
from lakeqa.sources import fs


class Replay:
    """Steps of ``messages``: step i ends before ``ends[i]`` (seconds since 1970), the last step has the rest."""

    def __init__(self, messages: DataFrame, ends: list[int], folder: str):
        self.messages, self.ends, self.folder = messages, ends, folder

    def release(self, step: int) -> None:
        """Let the stream see a step, also an empty one."""
        sent = F.unix_seconds("timestamp")
        rows = self.messages.select(*MESSAGE.names)
        if step > 0:
            rows = rows.where(sent >= self.ends[step - 1])
        if step < len(self.ends):
            rows = rows.where(sent < self.ends[step])
        rows.write.parquet(f"{self.folder}/aside/step-{step:06}")
        fs.rename(self.messages.sparkSession, f"{self.folder}/aside/step-{step:06}", f"{self.folder}/released/step-{step:06}")

    def records(self, spark: SparkSession) -> DataFrame:
        """The stream of all released steps; release one before the first start."""
        return spark.readStream.schema(MESSAGE).parquet(f"{self.folder}/released/*")

    def run(self, query: StreamingQuery, steps: Iterable[int]) -> None:
        """Release further steps to a running query, each once it has finished the one before, then stop it."""
        try:
            query.processAllAvailable()
            for step in steps:
                self.release(step)
                query.processAllAvailable()
        finally:
            query.stop()
