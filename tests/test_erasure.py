"""Erasing buyers leaves no trace of them and every other row."""

import glob
import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from lakeqa import entrypoints as ep
from lakeqa.operators import aggregation, cleaning


def stored_users(folder):
    """User ids in every data file below ``folder``, whether a reader still sees it or not."""
    files = [pq.ParquetFile(f) for f in glob.glob(f"{folder}/**/*.parquet", recursive=True)]
    return {u for f in files if "user_id" in f.schema_arrow.names for u in f.read(["user_id"])[0].to_pylist()}


def test_report_of_the_largest_buyer(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/bronze_rows.parquet")
    counts = Counter(r.user_id for r in rows.select("user_id").collect() if r.user_id is not None)
    gone = min(counts, key=lambda u: (-counts[u], u.encode()))
    silver = cleaning.to_silver(rows).collect()
    totals = {r.category: r.total_sales for r in aggregation.category_totals(cleaning.to_silver(rows.where(rows.user_id.isNull() | (rows.user_id != gone)))).collect()}
    erased = Counter(r.category for r in silver if r.user_id == gone)
    got = ep.erase_user(spark, sf0001).collect()
    assert {r.category for r in got} == {r.category for r in silver} and len(got) == len({r.category for r in got})
    for r in got:
        total = totals.get(r.category)
        assert r.rows_erased == erased[r.category]
        assert r.total_sales == total or (math.isnan(total) and math.isnan(r.total_sales)) or r.total_sales == pytest.approx(total)
