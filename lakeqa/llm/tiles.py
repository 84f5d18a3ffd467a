"""Groups of any size worked on in bounded pieces.

Comparing the members of a group with each other needs them in one place. A group too
large for that is cut into blocks, and every pair of blocks becomes a tile with a key of
its own, so that no task ever holds more than two blocks of one group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_tiles(members: DataFrame, size: Column, row_id: Column, rows: int) -> DataFrame:
    """Copy each member of a group of ``size`` rows to every tile its block takes part in.

    Adds ``block`` and ``tile_a <= tile_b``: tile (i, i) compares block i with itself,
    tile (i, j) compares block i with block j. Groups of at most ``rows`` rows have one tile.
    """
    blocks = F.greatest(F.lit(1), F.ceil(size / rows)).cast("int")
    dealt = members.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64(row_id), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.withColumns({"tile_a": F.least("block", "other"), "tile_b": F.greatest("block", "other")}).drop(
        "blocks", "other"
    )


def map_groups(df: DataFrame, keys: list[str], work: Callable[[pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Run ``work`` on each group of rows with equal ``keys``, many groups to a task.

    Rows are dealt out and sorted by key, then read in order, so a small group costs no
    call of its own into Spark and memory holds one group and one Arrow batch.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            cuts = pa.array([False] * (batch.num_rows - 1))
            for key in keys:
                column = batch.column(key)
                cuts = pc.or_(cuts, pc.not_equal(column.slice(1), column.slice(0, batch.num_rows - 1)))
            starts = [0, *(i + 1 for i in pc.indices_nonzero(cuts).to_pylist()), batch.num_rows]
            if rest and any(rest[-1].column(k)[-1] != batch.column(k)[0] for k in keys):
                yield from done(rest)
                rest = []
            for a, b in zip(starts[:-1], starts[1:]):
                rest.append(batch.slice(a, b - a))
                if b < batch.num_rows:
                    yield from done(rest)
                    rest = []
        if rest:
            yield from done(rest)

    def done(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = work(pa.Table.from_batches(parts).combine_chunks())
        if out is not None and out.num_rows:
            yield out

    # A fixed number: adaptive execution would merge partitions that are small but costly to work on.
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys).mapInArrow(scan, schema)
