"""Connected components of a table of links, by rounds of joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeqa.workspace import shared_root


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links (a, b)``: the smallest id it can reach.

    Each round gives every node the smallest component among itself and its neighbours,
    then lets it jump to its component's own component, so long chains shrink to half
    per round. A node with very many links costs one partial minimum per task. Rows
    with a null end are ignored; an empty table gives an empty result.
    """
    ends = links.select("a", "b").where("a is not null and b is not null and a != b")
    edges = saved(ends.union(ends.select("b", "a")).distinct())
    labels = edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("component"))
    labels = saved(labels)
    while True:
        near = (
            edges.join(labels, edges["b"] == labels["id"])
            .groupBy("a")
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, labels["id"] == near["a"]).select("id", F.least("component", "near").alias("to"), F.col("component").alias("was"))
        roots = lower.select(F.col("id").alias("root"), F.col("to").alias("up"))
        moved = lower.join(roots, lower["to"] == roots["root"], "left").select(
            "id", F.least("to", F.coalesce("up", "to")).alias("component"), "was"
        )
        moved = saved(moved)
        changed = moved.where("component != was").limit(1).count()
        labels = moved.select("id", "component")
        if not changed:
            return labels
