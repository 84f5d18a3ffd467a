"""Row-level cleaning of Bronze rows into Silver.

Cleaning is deliberately narrow: a row is dropped only when a field is null or the
price is NaN. Range checks and deduplication would change the totals, so there are
none; infinite, negative and zero prices, odd quantities, empty strings and
unreadable timestamps all stay. The same transforms serve batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeqa.functions.dates import event_date
from lakeqa.functions.text import silver_category
from lakeqa.schemas import TRANSACTION_COLUMNS


def is_complete(columns: list[str] | None = None, price: str = "price") -> Column:
    """True when no column is null and the price is not NaN; never null itself."""
    cols = columns or TRANSACTION_COLUMNS
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond & ~F.isnan(F.coalesce(F.col(price), F.lit(0.0)))


def drop_incomplete(bronze: DataFrame) -> DataFrame:
    """Complete Bronze rows, unchanged; repeated rows stay repeated."""
    return bronze.filter(is_complete())


def silver_rejects(bronze: DataFrame) -> DataFrame:
    """Exactly the Bronze rows that ``drop_incomplete`` leaves out, unchanged."""
    return bronze.filter(~is_complete())


def silver_with_rejects(bronze: DataFrame) -> DataFrame:
    """Every Bronze row with ``date`` and ``rejected``: complete rows as in Silver, the others unchanged.

    Both tables come out of one scan this way.
    """
    rejected = ~is_complete()
    return bronze.select(
        "user_id",
        "product_id",
        F.when(rejected, F.col("category")).otherwise(silver_category(F.col("category"))).alias("category"),
        "price",
        "quantity",
        "timestamp",
        F.when(~rejected, event_date(F.col("timestamp"))).alias("date"),
        rejected.alias("rejected"),
    )


def to_silver(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Complete rows with the category lower-cased (not trimmed) and the event date added.

    ``keep`` names other columns of ``bronze`` to carry along, such as a time of arrival.
    """
    return drop_incomplete(bronze).select(
        *keep,
        "user_id",
        "product_id",
        silver_category(F.col("category")).alias("category"),
        "price",
        "quantity",
        "timestamp",
        event_date(F.col("timestamp")).alias("date"),
    )


def revenue(price: str = "price", quantity: str = "quantity") -> Column:
    """Price times quantity in double precision; no integer overflow is possible."""
    return F.col(price) * F.col(quantity).cast("double")


def line_revenue(bronze: DataFrame) -> DataFrame:
    """Every complete Bronze line with its revenue."""
    return drop_incomplete(bronze).select(
        "user_id", "product_id", "category", "price", "quantity", revenue().alias("revenue")
    )


COMPLETE_SQL = (
    "user_id IS NOT NULL AND product_id IS NOT NULL AND category IS NOT NULL AND price IS NOT NULL"
    " AND quantity IS NOT NULL AND timestamp IS NOT NULL AND NOT isnan(price)"
)

# Equivalent SQL (DuckDB, tables as views under their names) for the operators above.
DROP_INCOMPLETE_SQL = f"SELECT * FROM bronze_rows WHERE {COMPLETE_SQL}"

SILVER_REJECTS_SQL = f"SELECT * FROM bronze_rows WHERE NOT ({COMPLETE_SQL})"

LINE_REVENUE_SQL = (
    "SELECT user_id, product_id, category, price, quantity, price * CAST(quantity AS DOUBLE) AS revenue"
    f" FROM bronze_rows WHERE {COMPLETE_SQL}"
)

# The event date rule in DuckDB terms: shape check, then the parts padded and cast.
DATE_SQL = (
    "CASE WHEN regexp_matches(trim(timestamp), '^[0-9]{4,7}(-[0-9]{1,2}(-[0-9]{1,2}([T ].*)?)?)?$') THEN"
    " try_cast(lpad(regexp_extract(trim(timestamp), '^([0-9]{4,7})', 1), 4, '0') || '-' ||"
    " lpad(coalesce(nullif(regexp_extract(trim(timestamp), '^[0-9]{4,7}-([0-9]{1,2})', 1), ''), '1'), 2, '0') || '-' ||"
    " lpad(coalesce(nullif(regexp_extract(trim(timestamp), '^[0-9]{4,7}-[0-9]{1,2}-([0-9]{1,2})', 1), ''), '1'), 2, '0')"
    " AS DATE) END"
)

SILVER_SQL = (
    "SELECT user_id, product_id, lower(category) AS category, price, quantity, timestamp,"
    f" {DATE_SQL} AS date FROM bronze_rows WHERE {COMPLETE_SQL}"
)
