"""A refresh of Gold and the index that holds impossible sales back.

Cleaning keeps infinite prices and absurd quantities, and one such row spoils the total of its
category and every answer about it. Here these rows go to a table of their own instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeqa.operators.cleaning import revenue
from lakeqa.plans.refresh import LakePaths, bronze_to_silver, gold_to_index, read_silver, replace_gold
from lakeqa.sources.tables import replace_table, spread_by
from lakeqa.workspace import shared_root


@dataclass(frozen=True)
class PossibleSales:
    """What the shop can sell; bounds are included."""

    lowest_price: float = 10.0
    highest_price: float = 1000.0
    fewest: int = 1
    most: int = 5

    def holds(self) -> Column:
        return F.col("price").between(self.lowest_price, self.highest_price) & F.col("quantity").between(self.fewest, self.most)


def guarded_totals(silver: DataFrame, possible: PossibleSales = PossibleSales()) -> DataFrame:
    """``category, rows_kept, rows_held, total_sales``; the total is null where no row is possible."""
    return silver.groupBy("category").agg(
        F.count_if(possible.holds()).alias("rows_kept"),
        F.count_if(~possible.holds()).alias("rows_held"),
        F.sum(F.when(possible.holds(), revenue())).alias("total_sales"),
    )


def guarded_refresh(
    spark: SparkSession, paths: LakePaths, held: str, possible: PossibleSales = PossibleSales(), embedder=None
) -> DataFrame:
    """Rebuild Silver, then Gold and the index from its possible rows; returns ``guarded_totals``.

    The other Silver rows replace the table at ``held``, unchanged and partitioned by date. As in
    the plain refresh, each table changes only once its new version is complete.
    """
    bronze_to_silver(spark, paths)
    silver = read_silver(spark, paths)
    replace_table(spread_by(silver.where(~possible.holds()), "date"), held, paths.fmt, ["date"])
    shared_root(spark)
    totals = guarded_totals(silver, possible).checkpoint()
    replace_gold(totals.where("rows_kept > 0").select("category", "total_sales"), paths)
    gold_to_index(spark, paths, embedder)
    return totals
