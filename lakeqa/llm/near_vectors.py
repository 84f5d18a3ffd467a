"""Near-duplicate vectors by lattice hashing, confirmed by their cosine.

Each table projects the unit vectors at random to eight dimensions and decodes the result
to the nearest point of the E8 lattice, whose cells are close to round. A vector lies in
its own cell and also looks into the nearest neighbouring ones. Whoever meets in a cell is
compared by exact cosine, so nothing below the threshold is ever linked; with the default
tables a pair right at 0.95 is missed about twice in ten thousand, closer ones less often.

Large cells are compared in tiles. A pair that meets several times counts only where it
meets first, so links are counted without writing out pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeqa.llm.components import connected_components, saved
from lakeqa.llm.tiles import map_groups, with_tiles

TABLES = 8
PROBES = 2
#: Length of a unit vector in lattice units after projection: larger means smaller cells.
SCALE = 2.0
TILE_ROWS = 1024


def _shortest() -> np.ndarray:
    """The 240 shortest lattice vectors: the steps from a cell to its neighbours."""
    pairs = [np.eye(8)[i] * a + np.eye(8)[j] * b for i, j in itertools.combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    halves = [np.array(s) for s in itertools.product((0.5, -0.5), repeat=8) if np.prod(s) > 0]
    return np.array(pairs + halves)


NEIGHBOURS = _shortest()


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum: round, and undo the least certain rounding of odd ones."""
    near = np.rint(points)
    off = points - near
    worst, row = np.abs(off).argmax(axis=1), np.arange(len(points))
    near[row, worst] += np.where(near.sum(axis=1) % 2 != 0, np.where(off[row, worst] >= 0, 1.0, -1.0), 0.0)
    return near


def nearest_lattice_point(points: np.ndarray) -> np.ndarray:
    """Nearest E8 points: the better of the two shifted copies of the even lattice."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def cells(unit: np.ndarray) -> np.ndarray:
    """Cell codes, shape (vectors, TABLES, 1 + PROBES): the own cell first, then those looked into."""
    width = unit.shape[1]
    out = np.empty((len(unit), TABLES, 1 + PROBES), np.int64)
    for table in range(TABLES):
        directions = np.random.default_rng([width, table]).normal(size=(width, 8))
        points = unit @ (np.linalg.qr(directions)[0] if width >= 8 else directions / np.sqrt(8)) * (SCALE * np.sqrt(max(width, 8) / 8))
        home = nearest_lattice_point(points)
        nearest = np.argsort(-((points - home) @ NEIGHBOURS.T), axis=1, kind="stable")[:, :PROBES]
        around = np.concatenate([home[:, None], home[:, None] + NEIGHBOURS[nearest]], axis=1)
        out[:, table] = np.ascontiguousarray((2 * around).astype(np.int8)).view(np.int64)[..., 0]
    return out


def _unit_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector once for every cell it lies in or looks into."""
    for batch in batches:
        widths = batch.column("width").to_numpy()
        for width in np.unique(widths):
            part = batch.filter(pa.array(widths == width))
            for at in range(0, part.num_rows, 1000):
                rows = part.slice(at, 1000)
                codes = cells(_unit_rows(rows.column("vector")))
                n, per = len(codes), TABLES * (1 + PROBES)
                copies = rows.take(pa.array(np.repeat(np.arange(n), per)))
                table = np.tile(np.repeat(np.arange(TABLES, dtype=np.int32), 1 + PROBES), n)
                home = np.tile(np.arange(per) % (1 + PROBES) == 0, n)
                arrays = [copies.column("vec_id"), copies.column("vector"), copies.column("width"), table, codes.reshape(-1), home]
                yield pa.RecordBatch.from_arrays([pa.array(a) if isinstance(a, np.ndarray) else a for a in arrays], ["vec_id", "vector", "width", "table", "cell", "home"])


def _lowest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 the smallest node reachable over the links a-b."""
    lowest = np.arange(n)
    while True:
        both = np.minimum(lowest[a], lowest[b])
        new = lowest.copy()
        np.minimum.at(new, a, both)
        np.minimum.at(new, b, both)
        new = new[new]
        if (new == lowest).all():
            return lowest
        lowest = new


def _first_meeting(codes: np.ndarray, i: np.ndarray, j: np.ndarray, table: int, cell: int) -> np.ndarray:
    """Which of the pairs (i, j), met in this cell, have met in none before it."""
    first = np.ones(len(i), bool)
    for t in range(table + 1):
        a, b = codes[i, t], codes[j, t]
        b_looks = (b[:, 1:] == a[:, :1]).any(axis=1)
        a_looks = (a[:, 1:] == b[:, :1]).any(axis=1)
        if t < table:
            first &= ~(b_looks | a_looks | (a[:, 0] == b[:, 0]))
        else:
            first &= ~(b_looks & (a[:, 0] < cell)) & ~(a_looks & (b[:, 0] < cell))
    return first


def _compare(min_cosine: float):
    def work(tile: pa.Table) -> pa.RecordBatch | None:
        if tile.num_rows < 2:
            return None
        tile = tile.sort_by("vec_id")
        ids, home, block = (tile[c].to_numpy(zero_copy_only=False) for c in ("vec_id", "home", "block"))
        unit = _unit_rows(tile["vector"])
        near = np.triu(unit @ unit.T >= min_cosine, 1)
        near &= home[:, None] | home[None, :]
        if tile["tile_a"][0].as_py() != tile["tile_b"][0].as_py():
            near &= block[:, None] != block[None, :]
        i, j = np.nonzero(near)
        if not len(i):
            return None
        new = _first_meeting(cells(unit), i, j, tile["table"][0].as_py(), tile["cell"][0].as_py())
        i, j = i[new], j[new]
        links = np.bincount(i, minlength=len(ids)) + np.bincount(j, minlength=len(ids))
        linked = np.flatnonzero(links)
        roots = _lowest_reachable(len(ids), i, j)[linked]
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(links[linked]), pa.array(ids[roots])], ["vec_id", "links", "root"])

    return work


def near_vector_groups(vectors: DataFrame, min_cosine: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each ``vec_id`` of ``vectors (vec_id, embedding)``.

    ``n_links`` counts the other vectors with a cosine of at least ``min_cosine``,
    ``component_id`` is the smallest vec_id reachable by links and ``kept`` marks that
    vector. Vectors that are null, empty or zero, or hold null or non-finite components,
    link with nothing; so do vectors of different lengths. Of rows with one vec_id the
    smallest vector counts, and all rows without one give a single row without links.
    Other columns are ignored.
    """
    rows = saved(vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("vector")))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    kind = vectors.schema["embedding"].dataType.simpleString()
    members = usable.select("vec_id", "vector", F.size("vector").alias("width")).mapInArrow(
        _members, f"vec_id long, vector {kind}, width int, table int, cell long, home boolean"
    )
    key = ["width", "table", "cell"]
    sizes = members.groupBy(*key).agg(F.count("*").alias("size")).where("size > 1")
    tiled = with_tiles(members.join(sizes, key), F.col("size"), F.col("vec_id"), TILE_ROWS)
    found = saved(
        map_groups(tiled.drop("size"), [*key, "tile_a", "tile_b"], _compare(min_cosine), "vec_id long, links long, root long")
    )
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    out = rows.select("vec_id").join(counts, "vec_id", "left").join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings: one row per vector with its links and group."""
    return near_vector_groups(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
