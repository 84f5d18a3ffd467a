"""Reports about buyers, from Silver.

A buyer is a ``user_id``. A shared guest account is one buyer, however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeqa.operators.cleaning import SILVER_SQL


def buyer_retention(silver: DataFrame) -> DataFrame:
    """``first_week, weeks_later, buyers``: how many buyers won in a week buy again in later ones.

    Weeks start on Monday and are named by it. Rows without a readable date are left out. Each
    task first reduces a buyer's rows to the weeks they fall in, so a buyer with a third of all
    rows moves as little data as any other, and what is gathered is one short list of weeks.
    """
    week = F.trunc("date", "week")
    weeks = silver.where("date is not null").groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    visits = weeks.select(F.array_min("weeks").alias("first_week"), F.explode("weeks").alias("week"))
    later = (F.date_diff("week", "first_week") / 7).cast("int")
    return visits.groupBy("first_week", later.alias("weeks_later")).agg(F.count("*").alias("buyers"))


# Equivalent SQL (DuckDB).
BUYER_RETENTION_SQL = (
    f"WITH visits AS (SELECT DISTINCT user_id, CAST(date_trunc('week', date) AS DATE) AS week FROM ({SILVER_SQL}) WHERE date IS NOT NULL),"
    " firsts AS (SELECT user_id, min(week) AS first_week FROM visits GROUP BY user_id)"
    " SELECT first_week, CAST((week - first_week) // 7 AS INTEGER) AS weeks_later, count(*) AS buyers"
    " FROM visits JOIN firsts USING (user_id) GROUP BY 1, 2"
)
