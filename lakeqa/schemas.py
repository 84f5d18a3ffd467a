"""Schemas and column names shared by every layer of the pipeline.

A transaction is a flat record of six nullable fields. Bronze holds exactly these
six columns, Silver adds the event ``date`` (its partition column), Gold holds one
total per category, and the vector index holds ``doc_id, text, embedding``.
"""

from __future__ import annotations

from pyspark.sql import types as T

TOPIC = "transactions"

TRANSACTION_COLUMNS = ["user_id", "product_id", "category", "price", "quantity", "timestamp"]

TRANSACTION = T.StructType(
    [
        T.StructField("user_id", T.StringType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("timestamp", T.StringType(), True),
    ]
)

# The same six keys, every one read as its raw JSON text; used to tell a missing or
# null key apart from a present value whose type does not fit.
TRANSACTION_AS_TEXT = T.StructType([T.StructField(c, T.StringType(), True) for c in TRANSACTION_COLUMNS])

SILVER = T.StructType(TRANSACTION.fields + [T.StructField("date", T.DateType(), True)])

# As stored: Silver and the rows it rejects are two parts of one table.
SILVER_STORED = T.StructType(SILVER.fields + [T.StructField("rejected", T.BooleanType(), True)])

GOLD = T.StructType(
    [
        T.StructField("category", T.StringType(), True),
        T.StructField("total_sales", T.DoubleType(), True),
    ]
)

INDEX = T.StructType(
    [
        T.StructField("doc_id", T.StringType(), True),
        T.StructField("text", T.StringType(), True),
        T.StructField("embedding", T.ArrayType(T.DoubleType()), True),
    ]
)

# Records as a message broker's stream source delivers them.
MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

ANSWER = T.StructType(
    [
        T.StructField("question_id", T.LongType(), True),
        T.StructField("answer", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
    ]
)

# Fallback answer when embedding, search or generation fails for a question.
FALLBACK_ANSWER = "Sorry, I couldn't process your query."

STATUS_OK = "ok"
STATUS_ERROR = "error"
STATUS_INVALID = "invalid"
STATUS_NO_INDEX = "no_index"

DEFAULT_DIM = 64
DEFAULT_K = 4
