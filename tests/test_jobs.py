"""Jobs that write storage: refresh, index versions, update calls, streams."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from lakeqa import entrypoints as ep
from lakeqa.models import ModelEmbedder
from lakeqa.schemas import MESSAGE
from lakeqa.workspace import shared_root

EVENTS_TO_TRANSACTIONS = """
SELECT CASE WHEN event_id % 50 = 1 THEN NULL ELSE CAST(user_id AS STRING) END AS user_id,
       'p' || CAST(get_json_object(props, '$.k') AS INT) AS product_id,
       CASE WHEN event_id % 7 = 0 THEN upper(element_at(array('electronics','clothing','books','home','sports'),
                                                         CAST(get_json_object(props, '$.k') AS INT) % 5 + 1))
            ELSE element_at(array('electronics','clothing','books','home','sports'),
                            CAST(get_json_object(props, '$.k') AS INT) % 5 + 1) END AS category,
       CASE WHEN event_id % 50 = 2 THEN NULL ELSE value END AS price,
       CAST(event_id % 5 + 1 AS INT) AS quantity,
       CASE WHEN event_id % 50 = 3 THEN 'not-a-date' ELSE date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS") END AS timestamp
FROM events
"""


def test_streams_equal_batch(spark, sf0001):
    batch_totals = {(r.category): (r.rows, r.total_sales) for r in ep.message_category_totals(spark, sf0001).collect()}
    stream_totals = {(r.category): (r.rows, r.total_sales) for r in ep.stream_category_totals(spark, sf0001).collect()}
    assert batch_totals.keys() == stream_totals.keys()
    for k, (rows, total) in batch_totals.items():
        assert stream_totals[k][0] == rows
        assert stream_totals[k][1] == pytest.approx(total, rel=1e-9) or stream_totals[k][1] == total
    assert ep.stream_silver(spark, sf0001).count() == ep.message_category_totals(spark, sf0001).agg(F.sum("rows")).first()[0]
    streamed = {r.question_id: (r.answer, r.status) for r in ep.stream_answer_questions(spark, sf0001).collect()}
    batch = {r.question_id: (r.answer, r.status) for r in ep.answer_questions(spark, sf0001).collect()}
    assert streamed == batch
    index = {r.doc_id: r.text for r in ep.stream_index_refresh(spark, sf0001).collect()}
    assert set(index) == set(batch_totals)


def test_stream_bronze_equals_parsed_topic(spark, sf0001):
    streamed = sorted(map(repr, ep.stream_to_bronze(spark, sf0001).collect()))
    batch = sorted(map(repr, ep.parse_payload(spark, sf0001).drop("partition", "offset").collect()))
    assert streamed == batch


def test_stream_reads_a_folder_of_part_files(spark, sf0001, scratch):
    from lakeqa import entrypoints as ep

    messages = spark.read.parquet(f"{sf0001}/messages.parquet")
    messages.repartition(3).write.parquet(f"{scratch}/messages.parquet")
    assert ep.stream_to_bronze(spark, scratch).count() == messages.count()
    with pytest.raises(FileNotFoundError):
        ep.stream_of(spark, scratch, "questions", messages.schema)


def test_approximate_search_fills_every_question_of_a_small_index(spark):
    from lakeqa.operators.approx import approx_nearest

    queries = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(5)], "question_id long, embedding array<double>")
    for n, k in ((1, 4), (2, 4), (16, 14)):
        entries = spark.createDataFrame([(f"e{i}", [float(i * i), float(i)]) for i in range(n)], "doc_id string, embedding array<double>")
        assert approx_nearest(queries, entries, k).count() == 5 * min(k, n)


def test_streamed_totals_without_messages_are_empty(spark, scratch):
    os.makedirs(f"{scratch}/messages.parquet")
    assert ep.stream_category_totals(spark, scratch).columns == ["category", "rows", "total_sales"]


def finished_batches(spark) -> dict[str, int]:
    """Micro-batches by checkpoint, of all streams so far."""
    root = shared_root(spark).removeprefix("file:")
    found = glob.glob(f"{root}/lakeqa/**/commits", recursive=True)
    return {folder: sum(name.isdigit() for name in os.listdir(folder)) for folder in found}


@pytest.mark.parametrize(
    "job",
    [
        ep.stream_daily_category_sales,
        ep.topic_health,
        ep.stream_index_refresh,
        ep.stream_category_totals,
        ep.stream_to_bronze,
        ep.stream_silver,
        ep.messages_to_answers,
    ],
)
def test_streams_read_small_files_together(spark, scratch, job):
    # Made-up sales, spread over four files.
    sale = """'{"user_id":"u","product_id":"p","category":"c","price":2.5,"quantity":1,"timestamp":"2026-03-02"}'"""
    sent = f"null key, cast({sale} as binary) value, 'transactions' topic, 0 partition, id offset, timestamp_seconds(id) timestamp, 0 timestampType"
    columns = [F.col(f.name).cast(f.dataType) for f in MESSAGE]
    spark.sql(f"SELECT {sent} FROM range(0, 40, 1, 4)").select(columns).write.parquet(f"{scratch}/messages.parquet")
    spark.sql("SELECT 1L question_id, 'c' question, timestamp_seconds(1) asked_at").write.parquet(f"{scratch}/questions.parquet")
    before = finished_batches(spark)
    assert job(spark, scratch).count() > 0
    assert [n for folder, n in finished_batches(spark).items() if folder not in before] == [1]
