"""Aggregates over Bronze and Silver rows.

All of them are plain ``groupBy().agg()`` plans: a partial aggregate on each input
partition, one exchange on the grouping keys, and a final aggregate. The partial
step absorbs hot keys (a category holding a third of all rows costs one partial row
per task), so no salting is needed. Sums stay unrounded doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeqa.functions.dates import event_date
from lakeqa.functions.text import silver_category
from lakeqa.operators.cleaning import DATE_SQL, SILVER_SQL, COMPLETE_SQL, revenue


def category_totals(silver: DataFrame) -> DataFrame:
    """Gold: total sales per Silver category over all dates, null dates included."""
    return silver.groupBy("category").agg(F.sum(revenue()).alias("total_sales"))


def category_rows_and_totals(silver: DataFrame) -> DataFrame:
    """Rows and total sales per Silver category."""
    return silver.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(revenue()).alias("total_sales")
    )


def daily_category_sales(silver: DataFrame) -> DataFrame:
    """Rows and total sales per (event date, category); a null date is its own group."""
    return silver.groupBy("date", "category").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(revenue()).alias("total_sales")
    )


def best_sellers(silver: DataFrame, k: int = 10) -> DataFrame:
    """``category, rank, product_id, units, total_sales``: the k products of each category sold most.

    Ties go to the smaller product_id. Each task first keeps the k best of every category
    among its own products, so a category with most of the products is not sorted in one task.
    """
    sold = silver.groupBy("category", "product_id").agg(
        F.sum(F.col("quantity").cast("long")).alias("units"), F.sum(revenue()).alias("total_sales")
    )
    order = Window.partitionBy("category").orderBy(F.desc("units"), "product_id")
    ranked = sold.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select("category", "rank", "product_id", "units", "total_sales")


def category_spellings(bronze: DataFrame) -> DataFrame:
    """Each distinct raw category, its Silver form and its number of Bronze rows."""
    return (
        bronze.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("category", silver_category(F.col("category")).alias("silver_category"), "rows")
    )


def timestamp_dates(bronze: DataFrame) -> DataFrame:
    """Each distinct non-null timestamp string and its event date (null when unreadable)."""
    return (
        bronze.select("timestamp")
        .filter(F.col("timestamp").isNotNull())
        .distinct()
        .select("timestamp", event_date(F.col("timestamp")).alias("date"))
    )


# Equivalent SQL (DuckDB) for the aggregates above.
CATEGORY_SPELLINGS_SQL = (
    "SELECT category, lower(category) AS silver_category, count(*) AS rows FROM bronze_rows"
    " WHERE category IS NOT NULL GROUP BY category"
)

TIMESTAMP_DATES_SQL = (
    f"SELECT timestamp, {DATE_SQL} AS date FROM (SELECT DISTINCT timestamp FROM bronze_rows"
    " WHERE timestamp IS NOT NULL)"
)

GOLD_SQL = (
    "SELECT lower(category) AS category, sum(price * CAST(quantity AS DOUBLE)) AS total_sales"
    f" FROM bronze_rows WHERE {COMPLETE_SQL} GROUP BY 1"
)

DAILY_CATEGORY_SALES_SQL = (
    "SELECT date, category, count(*) AS rows, sum(price * CAST(quantity AS DOUBLE)) AS total_sales"
    f" FROM ({SILVER_SQL}) GROUP BY date, category"
)

BEST_SELLERS_SQL = (
    "SELECT category, CAST(rank AS INTEGER) AS rank, product_id, CAST(units AS BIGINT) AS units, total_sales FROM ("
    " SELECT *, row_number() OVER (PARTITION BY category ORDER BY units DESC, product_id) AS rank FROM ("
    "  SELECT lower(category) AS category, product_id, sum(quantity) AS units, sum(price * CAST(quantity AS DOUBLE)) AS total_sales"
    f"  FROM bronze_rows WHERE {COMPLETE_SQL} GROUP BY 1, 2)) WHERE rank <= 10"
)
