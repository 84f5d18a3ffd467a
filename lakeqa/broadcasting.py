"""Broadcast joins only for tables whose size has been looked at."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers each: some 30 MB on every executor.
MAX_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcasting when it has at most ``max_rows`` rows, else as it is.

    Counting stops just past the limit. Pass a table that is cheap to read twice.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
