"""Column functions against plain-Python definitions of the same rules."""

import hashlib
import math
import re
import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeqa.functions import event_date, fixed2, sales_sentence
from lakeqa.functions.payload import decode_text, encode_transaction, is_one_object, parse_transaction
from lakeqa.operators.messages import to_bronze
from lakeqa.schemas import TRANSACTION


def py_embed(text, dim=64):
    counts = [0] * dim
    for tok in re.findall("[a-z0-9]+", text.lower()):
        counts[int(hashlib.md5(tok.encode()).hexdigest()[:8], 16) % dim] += 1
    norm = math.sqrt(sum(c * c for c in counts))
    return [c / norm if norm else 0.0 for c in counts]


def test_fixed2_examples(spark):
    values = [0.125, 0.375, 1.005, 2.675, 1234567.891, -3.14159, float("inf"), float("-inf"), float("nan"), -0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double").select("x", fixed2(F.col("x")).alias("f"))
    got = {r.x if not math.isnan(r.x) else "nan": r.f for r in df.collect()}
    assert got[0.125] == "0.12" and got[0.375] == "0.38" and got[1.005] == "1.00" and got[2.675] == "2.67"
    assert got[1234567.891] == "1234567.89" and got[-3.14159] == "-3.14"
    assert got[float("inf")] == "inf" and got[float("-inf")] == "-inf" and got["nan"] == "nan"
    assert got[-0.0] == "-0.00"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**64 - 1), min_size=200, max_size=200))
def test_fixed2_matches_python_on_random_doubles(spark, bits):
    values = [struct.unpack("d", struct.pack("Q", b))[0] for b in bits]
    values += [round(v, 3) for v in values if math.isfinite(v) and abs(v) < 1e7]
    df = spark.createDataFrame([(v,) for v in values], "x double").select("x", fixed2(F.col("x")).alias("f"))
    for r in df.collect():
        assert r.f == f"{r.x:.2f}", r.x


def test_sentence(spark):
    df = spark.createDataFrame([(" Books ", 282677.24)], "c string, t double")
    assert df.select(sales_sentence(F.col("c"), F.col("t"))).first()[0] == "Total sales for category  Books  is 282677.24"


def test_event_date_rules(spark):
    cases = {
        "2026-03-05T10:00:00+02:00": "2026-03-05",
        "2026-03-05 junk": "2026-03-05",
        "2026-03-05 a\nb": "2026-03-05",
        "2026-3-5": "2026-03-05",
        "2026": "2026-01-01",
        "2026-03": "2026-03-01",
        "  2026-03-05  ": "2026-03-05",
        "2026-02-30T10:00:00": None,
        "03/05/2026 10:00": None,
        "1741170000": None,
        "": None,
        "+2026-03-05": None,
        "2026-03-05X": None,
        "not-a-date": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "ts string").select(
        "ts", event_date(F.col("ts")).cast("string").alias("d")
    )
    assert {r.ts: r.d for r in df.collect()} == cases


# Payloads below are made up for the test: a base object and the documented variants.
BASE = '{"user_id": "u", "product_id": "p", "category": "Books", "price": 10.5, "quantity": 2, "timestamp": "2024-01-01T10:00:00.123456"}'


def _parse(spark, payloads):
    df = spark.createDataFrame([(p,) for p in payloads], "value binary")
    return [tuple(r) for r in to_bronze(df, topic=None).collect()]


def test_parse_edge_cases(spark):
    full = ("u", "p", "Books", 10.5, 2, "2024-01-01T10:00:00.123456")
    nulls = (None,) * 6
    cases = [
        (BASE, full),
        (BASE[:-1] + ', "coupon": "x"}', full),
        ("{oops", nulls),
        (BASE[:40], nulls),
        ("", nulls),
        ("null", nulls),
        ("{}", nulls),
        ("[" + BASE + "]", nulls),
        (BASE + " trailing", nulls),
        (BASE.replace('"quantity": 2', '"quantity": "2"'), full[:4] + (None,) + full[5:]),
        (BASE.replace('"quantity": 2', '"quantity": 2.0'), full[:4] + (None,) + full[5:]),
        (BASE.replace('"quantity": 2', '"quantity": 3000000000'), full[:4] + (None,) + full[5:]),
        (BASE.replace('"price": 10.5', '"price": "10.5"'), full[:3] + (None,) + full[4:]),
        (BASE.replace('"price": 10.5', '"price": 10'), full[:3] + (10.0,) + full[4:]),
        (BASE.replace('"price": 10.5', '"price": Infinity'), full[:3] + (float("inf"),) + full[4:]),
        (BASE.replace('"user_id": "u"', '"user_id": 7'), ("7",) + full[1:]),
        (BASE.replace('"category"', '"Category"'), full[:2] + (None,) + full[3:]),
    ]
    got = _parse(spark, [c[0].encode() for c in cases])
    for (payload, expected), row in zip(cases, got):
        assert row == expected, payload
    nan_row = _parse(spark, [BASE.replace('"price": 10.5', '"price": NaN').encode()])[0]
    assert math.isnan(nan_row[3])
    assert _parse(spark, [b"\xff\xfe" + BASE[2:].encode()])[0] == nulls


def test_parse_matches_python_json_on_messages(spark, sf001):
    import json

    msgs = spark.read.parquet(f"{sf001}/messages.parquet").select("partition", "offset", "value")
    parsed = {(r.partition, r.offset): tuple(r)[2:] for r in msgs.select("partition", "offset", F.inline(F.array(
        F.coalesce(parse_transaction(decode_text(F.col("value"))), F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in TRANSACTION.fields]))
    ))).collect()}
    for r in msgs.collect():
        text = bytes(r.value).decode("utf-8", "replace")
        try:
            obj = json.loads(text)
        except ValueError:
            obj = None
        row = parsed[(r.partition, r.offset)]
        if not isinstance(obj, dict):
            assert row == (None,) * 6
            continue
        for name, got in zip(["user_id", "product_id", "category", "price", "quantity", "timestamp"], row):
            v = obj.get(name)
            if name in ("price",):
                exp = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
            elif name == "quantity":
                exp = v if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31 else None
            else:
                exp = None if v is None else (v if isinstance(v, str) else json.dumps(v))
            if isinstance(exp, float) and math.isnan(exp):
                assert math.isnan(got)
            else:
                assert got == exp, (name, text[:80])


def test_one_object_detection(spark):
    df = spark.createDataFrame([(t,) for t in ["{}", " {} ", "5", "[1]", '"{x"', "null", "{} {}", "{oops"]], "t string")
    got = [r[0] for r in df.select(is_one_object(F.col("t"))).collect()]
    assert got == [True, True, False, False, False, False, False, False]


def test_encode_then_parse_is_identity(spark, odd):
    bronze = spark.read.parquet(f"{odd}/bronze_rows.parquet")
    back = to_bronze(bronze.select(encode_transaction().alias("value")), topic=None)

    def key(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)

    assert sorted(map(key, back.collect()), key=repr) == sorted(map(key, bronze.collect()), key=repr)


def test_payload_is_one_object_with_a_numeric_price(spark):
    from lakeqa.functions.payload import is_one_object, parse_transaction

    cases = {
        '{"user_id":"a","price":7.5}': (True, "7.5"),
        '{"price":"NaN"}': (True, None),
        '{"price": "Infinity"}': (True, None),
        '{"price":"-INF"}': (True, None),
        '{"price":NaN}': (True, "NaN"),
        '{"user_id":"a"},{"user_id":"b"}] x': (False, None),
        '{"user_id":"a"},{}': (False, None),
        '[{"price":1}]': (False, None),
        "null": (False, None),
        "": (False, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    rows = df.select("t", is_one_object(F.col("t")).alias("one"), parse_transaction(F.col("t")).alias("p")).collect()
    assert {r.t: (r.one, None if r.p is None or r.p.price is None else str(r.p.price).replace("nan", "NaN")) for r in rows} == cases


def test_number_text_and_infinite_prices_of_own_members(spark):
    # Made-up payloads: numbers where text belongs, and keys that also stand in nested objects and strings.
    payloads = {
        '{"user_id":7.10,"product_id":1e2,"category":-0.50E+3,"price":1,"quantity":1,"timestamp":7}': ("7.10", "1e2", "-0.50E+3", 1.0, "7"),
        '{"x":{"user_id":9.90},"user_id":7.10,"category":"7.50","product_id":"a \\" \\"user_id\\":1.10","price":Infinity,"y":{"price":"a"}}': ("7.10", 'a " "user_id":1.10', "7.50", math.inf, None),
        '{"price":"Infinity","x":{"price":1},"user_id":[1.0]}': ("[1.0]", None, None, None, None),
        '{"y":[{"a":"}"},{"price":"a"}],"price":-Infinity,"user_id":1.0,"user_id":2.50}': ("2.50", None, None, -math.inf, None),
    }
    rows = spark.createDataFrame([(p,) for p in payloads], "text string").select("text", parse_transaction(F.col("text")).alias("t"))
    got = {r.text: (r.t.user_id, r.t.product_id, r.t.category, r.t.price, r.t.timestamp) for r in rows.collect()}
    assert got == payloads
