"""Mix sources of a corpus to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent and normalised: 1
keeps the natural shares, 0 gives every source the same weight. The exponent is bisected
to the nearest to 1 that reaches a target entropy, or to the lowest at which no source is
repeated more often than a limit. The weights are then realised as token budgets, which
each source fills by going through its documents in passes. Documents lie in blocks, and
every pass takes the blocks in a new random order.

Everything is DataFrame work. The plan has one row per source; documents only meet that
row, so their texts are not shuffled while there are at most ``MAX_SOURCES`` sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeqa.broadcasting import broadcast_if_small
from lakeqa.llm.components import saved

#: Halvings of the exponent's range that one pass over the sources decides.
LEVELS = 5
BLOCK_TOKENS = 1_000_000
#: Up to this many sources the plan goes to the documents; beyond, documents go to the plan.
MAX_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Words of a text, and 1 for one without words, so that every document has a size."""
    return F.greatest(F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)), F.lit(1)).cast("long")


def _entropies(shares: DataFrame, exponents: list[float]) -> dict[float, float]:
    """Entropy in nats of the weights that each exponent gives; ``share`` is relative to the largest source."""
    power = F.pow("share", "exponent")
    rows = (
        shares.withColumn("exponent", F.explode(F.array(*map(F.lit, exponents))))
        .groupBy("exponent")
        .agg(F.sum(power).alias("total"), F.sum(power * F.log("share") * F.col("exponent")).alias("logs"))
        .select("exponent", (F.log("total") - F.col("logs") / F.col("total")).alias("entropy"))
    )
    return {row["exponent"]: row["entropy"] for row in rows.collect()}


def _repeats(shares: DataFrame, exponents: list[float]) -> dict[float, float]:
    """Passes through the smallest source while the largest is gone through once."""
    least = shares.agg(F.min("share")).first()[0]
    return {e: (1 / least) ** (1 - e) for e in exponents}


def bisect_exponent(shares: DataFrame, max_repeats: float | None, entropy: float | None) -> float:
    """The exponent in [0, 1] described above, to within a millionth.

    With ``entropy`` it is the highest whose weights reach that entropy (0 if none does),
    otherwise the lowest that keeps to ``max_repeats``. One pass over ``shares`` tries all
    points that the next few halvings can come to.
    """
    if shares.isEmpty():
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(4):
        step = (high - low) / 2**LEVELS
        points = [low + step * i for i in range(2**LEVELS + 1)]
        if entropy is not None:
            found = _entropies(shares, points)
            good = [p for p in points if found[p] >= entropy - 1e-12]
            low = max(good, default=0.0)
            high = min(1.0, low + step)
        else:
            found = _repeats(shares, points)
            high = min(p for p in points if found[p] <= max_repeats * (1 + 1e-12))
            low = max(0.0, high - step)
    return low if entropy is not None else high


def _unit(hashed: Column) -> Column:
    """A 64-bit hash as a number from 0 to 1."""
    return F.shiftrightunsigned(hashed, 11) / float(2**53)


def mix_sources(docs: DataFrame, max_repeats: float = 1.5, entropy: float | None = None, budget: int | None = None, seed: int = 7) -> DataFrame:
    """``docs (doc_id, text, source, ...)`` repeated to the target weights.

    Adds ``pass`` (from 0), ``block`` and ``place`` (0 to 1): in the order of ``place``
    the sources are interleaved at their weights throughout, and each pass through a source
    is a permutation of its blocks. Without a ``budget`` in words the largest source is gone
    through exactly once, so every document stays; with a smaller one the last pass of a
    source ends within a document of its share. A null source is a source of its own. Rows
    are documents also where they repeat; the added columns replace input columns of their
    name.
    """
    packed = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("name"),
        F.xxhash64(F.lit(seed), "doc_id", F.substring("text", 1, 50)).alias("key"),
        word_count(F.col("text")).alias("words"),
    )
    sized = packed.select("name", "key", "words")
    totals = saved(sized.groupBy("name").agg(F.sum("words").alias("total")))
    largest = totals.agg(F.max("total")).first()[0]
    shares = totals.select((F.col("total") / F.lit(largest or 1)).alias("share"))
    exponent = bisect_exponent(shares, max_repeats, entropy)
    weight = F.pow(F.col("total") / F.lit(largest or 1), F.lit(exponent))
    weights = totals.withColumn("weight", weight)
    if budget is None:
        scale = float(largest or 1)
    else:
        scale = budget / (weights.agg(F.sum("weight")).first()[0] or 1.0)
    plan = weights.select(
        "name",
        (F.col("weight") * scale / F.col("total")).alias("passes"),
        F.ceil(F.col("total") / BLOCK_TOKENS).alias("blocks"),
        "total",
    ).withColumn("full", F.floor(F.col("passes") + 1e-9))
    plan = plan.withColumn("rest", F.greatest(F.lit(0.0), (F.col("passes") - F.col("full")) * F.col("total")))
    plan = saved(plan)

    dealt = sized.join(broadcast_if_small(plan, MAX_SOURCES), "name").withColumn("block", F.pmod("key", "blocks"))
    turn = F.xxhash64(F.lit(seed), "full", "name", "block")
    sizes = dealt.groupBy("name", "block", "full", "rest").agg(F.sum("words").alias("words")).withColumn("turn", turn)
    so_far = Window.partitionBy("name").orderBy("turn", "block")
    last_block = (
        sizes.withColumn("before", F.sum("words").over(so_far) - F.col("words"))
        .where(F.col("before") < F.col("rest"))
        .groupBy("name")
        .agg(F.max_by(F.struct("block", "turn", (F.col("rest") - F.col("before")).alias("left")), F.struct("turn", "block")).alias("last"))
        .select("name", "last.*")
    )
    in_block = Window.partitionBy("name").orderBy("key")
    cut = (
        dealt.select("name", "block", "key", "words")
        .join(broadcast_if_small(saved(last_block), MAX_SOURCES), ["name", "block"])
        .withColumn("before", F.sum("words").over(in_block) - F.col("words"))
        .where(F.col("before") < F.col("left"))
        .groupBy("name", "turn")
        .agg(F.max("key").alias("last_key"))
    )
    plan = broadcast_if_small(saved(plan.join(cut, "name", "left").withColumnRenamed("turn", "last_turn")), MAX_SOURCES)

    placed = packed.join(plan, "name").withColumn("block", F.pmod("key", "blocks"))
    partly = (turn < F.col("last_turn")) | (turn == F.col("last_turn")) & (F.col("key") <= F.col("last_key"))
    copies = F.col("full") + F.coalesce(partly, F.lit(False)).cast("long")
    placed = placed.where(copies > 0).withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1)))
    turn_of_pass = _unit(F.xxhash64(F.lit(seed), "pass", "name", "block"))
    place = (F.col("pass") + turn_of_pass) / F.greatest(F.ceil("passes"), F.lit(1))
    added = ("pass", "block", "place")
    return placed.select(*(F.col(f"doc.`{c}`") for c in docs.columns if c not in added), "pass", "block", place.alias("place"))


def mixed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix: which documents to read in which pass, and where in the order."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).drop("text")
