"""Arrival, buyer and best-seller reports against plain Python."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from lakeqa import entrypoints as ep
from lakeqa.operators import aggregation, arrivals, buyers, cleaning
from lakeqa.sources.replay import Replay
from lakeqa.sources.versioned import read_latest
from lakeqa.streaming import totals

UTC = dt.timezone.utc


def parsed_rows(spark, tables):
    """``(arrival, category, date, sales)`` of every clean message; None for the others' last three."""
    clean = {(r.partition, r.offset): r for r in ep.parse_payload(spark, tables).collect()}
    dates = {r.timestamp: r.date for r in aggregation.timestamp_dates(ep.parse_payload(spark, tables)).collect()}
    lower = {r.category: r.silver_category for r in aggregation.category_spellings(ep.parse_payload(spark, tables)).collect()}
    # Seconds since 1970 do not depend on any time zone.
    sent = spark.read.parquet(f"{tables}/messages.parquet").where("topic = 'transactions'").selectExpr("partition", "offset", "unix_micros(timestamp) as t")
    for m in sent.collect():
        r = clean[m.partition, m.offset]
        arrival = dt.datetime.fromtimestamp(m.t // 10**6, UTC).replace(microsecond=m.t % 10**6)
        if None in (r.user_id, r.product_id, r.category, r.price, r.quantity, r.timestamp) or math.isnan(r.price):
            yield arrival, None, None, None
        else:
            yield arrival, lower[r.category], dates[r.timestamp], r.price * r.quantity


def close(a, b):
    return a == b or (math.isnan(a) and math.isnan(b)) or a == pytest.approx(b, rel=1e-9, abs=1e-6)


@pytest.fixture(params=["UTC", "Pacific/Auckland"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_gold_after_each_refresh(spark, sf0001, zone):
    rows = list(parsed_rows(spark, sf0001))
    got = {(r.refresh_date, r.category): (r.rows, r.total_sales) for r in ep.refresh_history(spark, sf0001).collect()}
    expected = {}
    for day in {a.date() for a, *_ in rows}:
        sums = defaultdict(lambda: [0, 0.0])
        for arrival, category, _, sales in rows:
            if category is not None and arrival.date() <= day:
                sums[category][0] += 1
                sums[category][1] += sales
        expected |= {(day, c): v for c, v in sums.items()}
    assert got.keys() == expected.keys()
    assert all(got[k][0] == n and close(got[k][1], total) for k, (n, total) in expected.items())
    last = max(day for day, _ in got)
    whole = {r.category: (r.rows, r.total_sales) for r in ep.message_category_totals(spark, sf0001).collect()}
    assert {c for day, c in got if day == last} == whole.keys()
    assert all(got[last, c][0] == n and close(got[last, c][1], total) for c, (n, total) in whole.items())


def test_late_arrivals(spark, sf0001, zone):
    expected = defaultdict(lambda: [0, 0, 0.0, 0.0, dt.datetime.min.replace(tzinfo=UTC)])
    for arrival, category, date, sales in parsed_rows(spark, sf0001):
        if date is not None:
            late, sums = arrival.date() > date, expected[date]
            sums[0] += 1
            sums[1] += late
            sums[2] += sales
            sums[3] += sales if late else 0.0
            sums[4] = max(sums[4], arrival)
    got = {r.date: r for r in ep.late_arrivals(spark, sf0001).selectExpr("*", "unix_micros(last_arrival) as t").collect()}
    assert got.keys() == expected.keys()
    for date, (rows, late_rows, total, late_sales, last) in expected.items():
        r = got[date]
        assert (r.rows, r.late_rows, r.t) == (rows, late_rows, round(last.timestamp() * 10**6))
        assert close(r.total_sales, total) and close(r.late_sales, late_sales)


def test_reports_on_no_messages(spark, sf0001):
    none = spark.read.parquet(f"{sf0001}/messages.parquet").limit(0)
    assert arrivals.refresh_history(none).count() == 0 and arrivals.late_arrivals(none).count() == 0


def test_best_sellers_with_ties_and_a_hot_category(spark):
    # Made-up sales: most rows in one category, equal units, and negative ones.
    rows = [("u", f"p{i % 300:03}", "Hot", 1.0, i % 5 - 1, "2024-01-01") for i in range(3000)]
    rows += [("u", "é", "b", 2.0, 2147483647, "x")] * 2 + [("u", "z", "b", 2.0, -1, "x"), ("u", "y", "B", 2.0, -1, "x"), ("u", None, "b", 1.0, 9, "x")]
    bronze = spark.createDataFrame(rows, "user_id string, product_id string, category string, price double, quantity int, timestamp string").repartition(6)
    units = defaultdict(int)
    for _, product, category, _, quantity, _ in rows:
        if product is not None:
            units[category.lower(), product] += quantity
    expected = set()
    for category in ("hot", "b"):
        order = sorted((-n, p) for (c, p), n in units.items() if c == category)
        expected |= {(category, i + 1, p, -n) for i, (n, p) in enumerate(order[:7])}
    found = aggregation.best_sellers(cleaning.to_silver(bronze), 7)
    # The k best of each task, then the k best of all.
    assert found._jdf.queryExecution().executedPlan().toString().count("WindowGroupLimit") == 2
    assert {(r.category, r.rank, r.product_id, r.units) for r in found.collect()} == expected


def test_hourly_health(spark, sf0001, zone):
    expected = defaultdict(lambda: [0, 0, 0])
    for arrival, category, *_ in parsed_rows(spark, sf0001):
        hour = int(arrival.timestamp()) // 3600
        expected[hour][0] += 1
        expected[hour][2] += category is None
    for r in ep.unparsed_messages(spark, sf0001).selectExpr("unix_seconds(timestamp) as t").collect():
        expected[r.t // 3600][1] += 1
        expected[r.t // 3600][2] -= 1
    rows = ep.topic_health(spark, sf0001).selectExpr("unix_seconds(hour) / 3600 as h", "messages", "unparsed", "incomplete").collect()
    assert {r.h: [*r][1:] for r in rows} == {h: expected[h] for h in range(min(expected), max(expected) + 1)}
    assert len(rows) == len({r.h for r in rows})


def test_hourly_health_after_a_restart(spark, sf0001, scratch):
    messages = spark.read.parquet(f"{sf0001}/messages.parquet")
    replay = Replay(messages, [1773619200, 1774000000], f"{scratch}/messages")
    replay.release(0)
    for steps in ([1], [2]):
        replay.run(totals.start_topic_health(replay.records(spark), f"{scratch}/hours", f"{scratch}/checkpoint"), steps)
    found = read_latest(spark, f"{scratch}/hours")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, arrivals.hourly_health(messages).collect()))
    assert arrivals.with_silent_hours(found.limit(0)).count() == 0


def test_retention_of_buyers(spark):
    # Made-up visits: a guest account with most rows, a Sunday and the Monday after it, and no date.
    days = [("guest", "2024-01-07")] * 500 + [("guest", "2024-01-08"), ("guest", "2024-03-01"), ("", "2024-01-01"), ("b", "2024-01-08"), ("b", None)]
    silver = spark.createDataFrame(days, "user_id string, date string").selectExpr("user_id", "cast(date as date) as date")
    got = {(str(r.first_week), r.weeks_later): r.buyers for r in buyers.buyer_retention(silver).collect()}
    assert got == {("2024-01-01", 0): 2, ("2024-01-01", 1): 1, ("2024-01-01", 8): 1, ("2024-01-08", 0): 1}
