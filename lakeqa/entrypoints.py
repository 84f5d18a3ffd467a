"""Ready-made jobs over a folder of source tables, one function per report or job.

Each function takes a session and the folder holding the source tables
(``messages``, ``bronze_rows``, ``questions``, ``question_vectors``,
``index_entries``, ``index_updates``, each ``<name>.parquet``) and returns a
DataFrame. Jobs that write layers do so under a fresh folder in the session's shared
checkpoint location and return what they wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeqa.functions.embedding import HashingEmbedder, nonzero_weights
from lakeqa.functions.text import sales_sentence
from lakeqa import models
from lakeqa.operators import aggregation, answering, approx, arrivals, buyers, cleaning, history, knn, messages
from lakeqa.plans import end_to_end, erasure, guarded, refresh, updates
from lakeqa.schemas import DEFAULT_DIM, DEFAULT_K, GOLD, INDEX, MESSAGE, SILVER, TRANSACTION
from lakeqa.sources import bronze as bronze_files
from lakeqa.sources import fs
from lakeqa.sources.index import live_version, load_index, save_index, usable_entries
from lakeqa.sources.messages import message_stream, publish
from lakeqa.sources.replay import Replay
from lakeqa.sources.tables import read_table
from lakeqa.sources.versioned import note_written, read_latest
from lakeqa.streaming import answers as stream_answers
from lakeqa.streaming import ingest, totals
from lakeqa.workspace import fresh_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def lake(spark: SparkSession, name: str) -> refresh.LakePaths:
    root = fresh_dir(spark, name)
    return refresh.LakePaths(
        bronze=f"{root}/bronze", silver=f"{root}/silver", gold=f"{root}/gold", index=f"{root}/index"
    )


def lake_on_bronze(spark: SparkSession, tables_dir: str, name: str) -> refresh.LakePaths:
    """Layer paths whose Bronze is the given ``bronze_rows`` table."""
    paths = lake(spark, name)
    return refresh.LakePaths(
        bronze=table_path(tables_dir, "bronze_rows"), silver=paths.silver, gold=paths.gold, index=paths.index
    )


# Bronze and Silver reports


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_incomplete(table(spark, tables_dir, "bronze_rows"))


def silver_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the Silver rebuild and return the rejected rows it wrote with Silver."""
    paths = lake_on_bronze(spark, tables_dir, "silver-rejects")
    refresh.bronze_to_silver(spark, paths)
    return refresh.read_silver_rejects(spark, paths)


def normalize_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregation.category_spellings(table(spark, tables_dir, "bronze_rows"))


def derive_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregation.timestamp_dates(table(spark, tables_dir, "bronze_rows"))


def line_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.line_revenue(table(spark, tables_dir, "bronze_rows"))


def daily_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregation.daily_category_sales(cleaning.to_silver(table(spark, tables_dir, "bronze_rows")))


def best_sellers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return aggregation.best_sellers(cleaning.to_silver(table(spark, tables_dir, "bronze_rows")), k)


def buyer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buyers.buyer_retention(cleaning.to_silver(table(spark, tables_dir, "bronze_rows")))


# Message reports


def decode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.decode_payloads(table(spark, tables_dir, "messages"))


def parse_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.parse_payloads(table(spark, tables_dir, "messages"), keep=("partition", "offset"))


def unparsed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the topic in batch: Bronze rows plus the quarantine table, which is returned."""
    root = fresh_dir(spark, "quarantine")
    msgs = table(spark, tables_dir, "messages")
    messages.to_bronze(msgs).write.mode("append").parquet(f"{root}/bronze")
    messages.unparsed_messages(msgs).write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def type_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.type_mismatches(table(spark, tables_dir, "messages"))


def repeated_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.repeated_payloads(table(spark, tables_dir, "messages"))


def message_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    bronze = messages.to_bronze(table(spark, tables_dir, "messages"))
    return aggregation.category_rows_and_totals(cleaning.to_silver(bronze))


def refresh_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrivals.refresh_history(table(spark, tables_dir, "messages"))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrivals.late_arrivals(table(spark, tables_dir, "messages"))


def publish_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish Bronze as text-line messages (no broker here) and return them as sent."""
    out = fresh_dir(spark, "published")
    publish(messages.publish_rows(table(spark, tables_dir, "bronze_rows")), fmt="text", path=out)
    return spark.read.text(out).select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary"))


def message_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    published = messages.publish_rows(table(spark, tables_dir, "bronze_rows"))
    return messages.to_bronze(published, topic=None)


# Layer jobs


def bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = lake_on_bronze(spark, tables_dir, "silver")
    refresh.bronze_to_silver(spark, paths)
    return refresh.read_silver(spark, paths)


def silver_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = lake_on_bronze(spark, tables_dir, "gold")
    refresh.bronze_to_silver(spark, paths)
    refresh.silver_to_gold(spark, paths)
    return read_table(spark, paths.gold, GOLD)


def gold_to_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = lake_on_bronze(spark, tables_dir, "index")
    refresh.bronze_to_silver(spark, paths)
    refresh.silver_to_gold(spark, paths)
    refresh.gold_to_index(spark, paths)
    return read_table(spark, live_version(spark, paths.index), INDEX)


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.full_refresh(spark, lake_on_bronze(spark, tables_dir, "refresh"))


def guarded_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refresh without impossible sales; these end in a table of their own."""
    paths = lake_on_bronze(spark, tables_dir, "guarded")
    return guarded.guarded_refresh(spark, paths, fresh_dir(spark, "held-back"))


def erase_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase the buyer with the most rows from a lake of its own, built from ``bronze_rows``."""
    paths = lake(spark, "erasure")
    bronze = table(spark, tables_dir, "bronze_rows")
    bronze.write.parquet(paths.bronze)
    note_written(paths.bronze)
    refresh.full_refresh(spark, paths)
    buyers = bronze.where("user_id is not null").groupBy("user_id").count()
    return erasure.erase_users(spark, paths, buyers.orderBy(F.desc("count"), "user_id").limit(1))


def gold_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    gold = aggregation.category_totals(cleaning.to_silver(table(spark, tables_dir, "bronze_rows")))
    return gold.select(
        F.col("category").alias("doc_id"), sales_sentence(F.col("category"), F.col("total_sales")).alias("text")
    )


# Index and retrieval


def load_saved_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_index(spark, table_path(tables_dir, "index_entries"), dim=DEFAULT_DIM)


def _embedded_weights(df: DataFrame, keys: list[str], text: str) -> DataFrame:
    vec = HashingEmbedder().embed(F.col(text))
    return (
        df.select(*keys, F.explode(nonzero_weights(vec)).alias("w"))
        .select(*keys, F.col("w.dim").alias("dim"), F.col("w.weight").alias("weight"))
    )


def embed_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _embedded_weights(table(spark, tables_dir, "questions"), ["question_id"], "question")


def embed_update_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _embedded_weights(table(spark, tables_dir, "index_updates"), ["update_id", "position"], "text")


def _usable_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usable_entries(load_saved_index(spark, tables_dir))


def similarity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    qv = answering.usable_vectors(table(spark, tables_dir, "question_vectors"))
    return knn.all_distances(qv, _usable_index(spark, tables_dir).select("doc_id", "embedding"))


def nearest_entries(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    qv = answering.usable_vectors(table(spark, tables_dir, "question_vectors"))
    return knn.nearest(qv, _usable_index(spark, tables_dir).select("doc_id", "embedding"), k=k)


def question_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    entries = _usable_index(spark, tables_dir)
    qv = answering.usable_vectors(table(spark, tables_dir, "question_vectors"))
    near = knn.nearest(qv, entries.select("doc_id", "embedding"), k=DEFAULT_K)
    return answering.prompts(table(spark, tables_dir, "questions"), near, entries)


def answer_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answering.answer_from_vectors(
        table(spark, tables_dir, "questions"), table(spark, tables_dir, "question_vectors"), _usable_index(spark, tables_dir)
    )


def answer_from_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline answers against the index that is built from Bronze, read once, and saved for the search."""
    gold = aggregation.category_totals(cleaning.to_silver(table(spark, tables_dir, "bronze_rows")))
    index = save_index(refresh.index_rows(gold), fresh_dir(spark, "answer-index"))
    entries = read_table(spark, index, INDEX)
    return answering.answer_from_texts(table(spark, tables_dir, "questions"), entries, HashingEmbedder())


def nearest_entries_offline(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    emb = HashingEmbedder()
    entries = table(spark, tables_dir, "index_entries").select("doc_id", emb.embed(F.col("text")).alias("embedding"))
    asked = (
        table(spark, tables_dir, "questions")
        .filter(F.col("question").isNotNull())
        .select("question_id", emb.embed(F.col("question")).alias("embedding"))
    )
    return knn.nearest(asked, entries, k=k)


# Index update calls


def index_update_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.update_history(table(spark, tables_dir, "index_updates"))


def replace_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every update call to a fresh index and return the texts it ends with."""
    root = fresh_dir(spark, "replaced-index")
    return updates.apply_index_updates(spark, table(spark, tables_dir, "index_updates"), f"{root}/index")


def answers_as_of_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return updates.answers_as_of_updates(table(spark, tables_dir, "questions"), table(spark, tables_dir, "index_updates"))


# Streams, each run until caught up with what the source holds

#: Bytes of source files in a micro-batch at most: enough to keep all cores busy.
BATCH_BYTES = 1 << 30
#: Ends of the replayed steps: midnight UTC on 9, 16 and 23 March 2026.
WEEKS = [1773014400, 1773619200, 1774224000]


def stream_of(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    """A table read as a file stream, whether it is one file or a folder of part files.

    A file source only takes folders or patterns, so the table's own name is given as a
    pattern with one choice. Small files are read many at a time, since every micro-batch
    costs the same for its state and its log, however few rows it brings.
    """
    path = table_path(tables_dir, name)
    if not fs.exists(spark, path):
        raise FileNotFoundError(path)
    folder, _, last = path.rpartition("/")
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(f"{folder}/{{{last}}}")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_of(spark, tables_dir, "messages", MESSAGE)


def stream_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the topic from the earliest record; a second run from the checkpoint adds nothing."""
    bronze = f"{fresh_dir(spark, 'stream-bronze')}/bronze"
    for _ in range(2):
        ingest.run_until_caught_up(ingest.start_bronze(_records(spark, tables_dir), bronze, trigger={"availableNow": True}))
    return read_table(spark, bronze, TRANSACTION)


def stream_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = f"{fresh_dir(spark, 'stream-silver')}/silver"
    ingest.run_until_caught_up(ingest.start_silver(_records(spark, tables_dir), silver, trigger={"availableNow": True}))
    return read_table(spark, silver, SILVER)


def compact_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the topic day by day, merging Bronze's files on 16 March 2026 between two runs of the stream.

    ``moment, category, rows, files``: what a reader of Bronze finds just before the merge (1),
    just after it (2) and at the end (3).
    """
    root = fresh_dir(spark, "compaction")
    bronze, records = f"{root}/bronze", table(spark, tables_dir, "messages")
    # One row per day.
    days = sorted(r[0] for r in records.select(F.floor(F.unix_seconds("timestamp") / 86400)).distinct().collect())
    replay = Replay(records, [day * 86400 for day in days[1:]], f"{root}/messages")
    before = max(1, sum(day * 86400 < WEEKS[1] for day in days))

    def look(moment: int) -> None:
        found = bronze_files.read_bronze(spark, bronze).groupBy("category").agg(F.count("*").alias("rows"))
        files = F.lit(bronze_files.data_files(spark, bronze)).cast("long")
        found.select(F.lit(moment).alias("moment"), "category", "rows", files.alias("files")).write.mode("append").parquet(f"{root}/seen")

    replay.release(0)
    replay.run(ingest.start_bronze(replay.records(spark), bronze), range(1, before))
    look(1)
    bronze_files.merge_files(spark, bronze)
    look(2)
    replay.run(ingest.start_bronze(replay.records(spark), bronze), range(before, len(days)))
    look(3)
    return spark.read.parquet(f"{root}/seen")


def _totals(spark: SparkSession, tables_dir: str, start, name: str, schema: str | StructType) -> DataFrame:
    """The table that a stream started by ``start`` keeps, empty with ``schema`` if no message came."""
    root = fresh_dir(spark, name)
    query = start(_records(spark, tables_dir), f"{root}/table", f"{root}/_checkpoints", trigger={"availableNow": True})
    ingest.run_until_caught_up(query)
    found = read_latest(spark, f"{root}/table")
    return spark.createDataFrame([], schema) if found is None else found


def stream_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _totals(spark, tables_dir, totals.start_category_totals, "stream-totals", "category string, rows long, total_sales double")


def stream_daily_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _totals(spark, tables_dir, totals.start_daily_category_sales, "stream-daily", "date date, category string, rows long, total_sales double")


def topic_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What arrived in each hour and how much of it was unusable, silent hours included."""
    hours = _totals(spark, tables_dir, totals.start_topic_health, "topic-health", "hour long, messages long, unparsed long, incomplete long")
    return arrivals.with_silent_hours(hours)


def stream_index_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _totals(spark, tables_dir, totals.start_index_refresh, "stream-index", INDEX).select("doc_id", "text", "embedding")


def stream_index_refresh_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the index current over the messages replayed in weeks, stopped half-way and restarted.

    ``doc_id, text_at_stop, text, embedding``: each category's entry at the end, and its text
    when the stream was stopped.
    """
    root = fresh_dir(spark, "index-restart")
    replay = Replay(table(spark, tables_dir, "messages"), WEEKS, f"{root}/messages")

    def start():
        return totals.start_index_refresh(replay.records(spark), f"{root}/index", f"{root}/_checkpoints")

    def entries() -> DataFrame:
        return read_latest(spark, f"{root}/index") or spark.createDataFrame([], INDEX)

    replay.release(0)
    replay.run(start(), [1])
    # Written down, since the restarted stream replaces the version it is read from.
    entries().select("doc_id", F.col("text").alias("text_at_stop")).write.parquet(f"{root}/at-stop")
    replay.run(start(), [2, 3])
    stopped = spark.read.parquet(f"{root}/at-stop")
    return entries().join(stopped, "doc_id", "left").select("doc_id", "text_at_stop", "text", "embedding")


def stream_answer_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream-answers")
    questions = stream_of(spark, tables_dir, "questions", table(spark, tables_dir, "questions").schema)
    query = stream_answers.start_answering(
        spark,
        questions,
        table(spark, tables_dir, "question_vectors"),
        table_path(tables_dir, "index_entries"),
        f"{root}/answers",
        f"{root}/_checkpoints",
        trigger={"availableNow": True},
    )
    ingest.run_until_caught_up(query)
    return stream_answers.read_answers(spark, f"{root}/answers")


def messages_to_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return end_to_end.messages_to_answers(
        spark, _records(spark, tables_dir), table(spark, tables_dir, "questions"), lake(spark, "end-to-end")
    )


# Approximate search and caller models


def approx_nearest_entries(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    qv = answering.usable_vectors(table(spark, tables_dir, "question_vectors"))
    return approx.approx_nearest(qv, _usable_index(spark, tables_dir).select("doc_id", "embedding"), k=k)


def approx_nearest_entries_large(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Approximate nearest entries in the saved index of a large marketplace."""
    qv = answering.usable_vectors(table(spark, tables_dir, "question_vectors"))
    entries = answering.usable_vectors(table(spark, tables_dir, "market_index"), key="entry_id")
    return approx.approx_nearest(qv, entries, k=k, entry_key="entry_id")


def embed_with_model(spark: SparkSession, tables_dir: str, make_client=None, dim: int = DEFAULT_DIM) -> DataFrame:
    """``kind, item_id, position, embedding`` for every question and every submitted index text.

    ``make_client`` builds the caller's embedding client on each executor; without one
    an offline client with the default embedder's vectors stands in. Each distinct text
    is embedded once.
    """
    embedder = models.ModelEmbedder(make_client or models.local_hashing_client(dim), dim=dim)
    asked = table(spark, tables_dir, "questions").select(
        F.lit("question").alias("kind"),
        F.col("question_id").alias("item_id"),
        F.lit(None).cast("int").alias("position"),
        F.col("question").alias("text"),
    )
    submitted = table(spark, tables_dir, "index_updates").select(
        F.lit("index_text").alias("kind"), F.col("update_id").alias("item_id"), "position", "text"
    )
    both = asked.unionByName(submitted)
    return models.embed_distinct(both, "text", embedder).select("kind", "item_id", "position", "embedding")


def answer_with_model(spark: SparkSession, tables_dir: str, make_client=None) -> DataFrame:
    """Answers generated by the caller's language model from each question's prompt.

    Without ``make_client`` an offline extractive client (the first context passage)
    stands in for the hosted model.
    """
    entries = _usable_index(spark, tables_dir)
    qv = answering.usable_vectors(table(spark, tables_dir, "question_vectors"))
    near = knn.nearest(qv, entries.select("doc_id", "embedding"), k=DEFAULT_K)
    questions = table(spark, tables_dir, "questions")
    prompt_rows = answering.prompts(questions, near, entries)
    return answering.answers_with_model(questions, prompt_rows, make_client or models.extractive_client())


def files_to_bronze_job(spark: SparkSession, folder: str, bronze: str) -> DataFrame:
    """Land a folder of JSON-lines files as Bronze, read as a stream with a checkpoint."""
    records = message_stream(spark, fmt="text", path=folder)
    ingest.run_until_caught_up(ingest.start_bronze(records, bronze, trigger={"availableNow": True}, topic=None))
    return read_table(spark, bronze, TRANSACTION)
