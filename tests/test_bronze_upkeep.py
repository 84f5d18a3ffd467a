"""Adding to Bronze, merging its files and erasing from the result, on sales made up for these tests."""

import glob
import math
import os
from collections import Counter

import pytest

from lakeqa import entrypoints as ep
from lakeqa.operators.messages import publish_rows
from lakeqa.schemas import TRANSACTION

NOTHING = (None,) * 6
SALES = [(f"u{i % 7}", f"p{i % 5}", "Toys", 10.0 + i, 1 + i % 3, "2024-01-01") for i in range(60)]
SALES += [NOTHING] * 9 + [("u1", "p1", "b", math.nan, 1, "x")] * 3 + [("u1", None, "b", math.inf, 1, "x")] * 2


def frame(spark, rows):
    return spark.createDataFrame(rows, TRANSACTION)


def counted(rows):
    return Counter(map(repr, rows))


def test_the_stream_goes_on_after_a_merge(spark, sf0001):
    seen = {}
    for r in ep.compact_bronze(spark, sf0001).collect():
        seen.setdefault(r.moment, {})[r.category] = r.rows, r.files
    assert {c: n for c, (n, _) in seen[1].items()} == {c: n for c, (n, _) in seen[2].items()}
    assert {f for _, f in seen[2].values()} == {1} and min(f for _, f in seen[1].values()) > 1
    whole = Counter(r.category for r in ep.parse_payload(spark, sf0001).collect())
    assert {c: n for c, (n, _) in seen[3].items()} == whole
