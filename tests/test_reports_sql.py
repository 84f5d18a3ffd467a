"""Batch reports against equivalent SQL in DuckDB, on the shared tables."""

import pytest

from lakeqa import entrypoints as ep
from lakeqa.operators import aggregation, buyers, cleaning, messages
from tests.helpers import assert_matches_sql

CASES = [
    (ep.drop_incomplete, cleaning.DROP_INCOMPLETE_SQL),
    (ep.silver_rejects, cleaning.SILVER_REJECTS_SQL),
    (ep.line_revenue, cleaning.LINE_REVENUE_SQL),
    (ep.normalize_category, aggregation.CATEGORY_SPELLINGS_SQL),
    (ep.derive_date, aggregation.TIMESTAMP_DATES_SQL),
    (ep.daily_category_sales, aggregation.DAILY_CATEGORY_SALES_SQL),
    (ep.silver_to_gold, aggregation.GOLD_SQL),
    (ep.bronze_to_silver, cleaning.SILVER_SQL),
    (ep.best_sellers, aggregation.BEST_SELLERS_SQL),
    (ep.buyer_retention, buyers.BUYER_RETENTION_SQL),
    (ep.repeated_payloads, messages.REPEATED_PAYLOADS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_equivalent_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_matches_sql(query(spark, tables), tables, sql)
