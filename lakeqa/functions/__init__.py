"""Column-level functions: each takes and returns ``pyspark.sql.Column`` expressions."""

from lakeqa.functions.dates import event_date
from lakeqa.functions.payload import (
    decode_text,
    encode_transaction,
    is_one_object,
    parse_transaction,
    parse_transaction_text,
    transaction_fields,
)
from lakeqa.functions.text import fixed2, sales_sentence, silver_category

__all__ = [
    "decode_text",
    "encode_transaction",
    "event_date",
    "fixed2",
    "is_one_object",
    "parse_transaction",
    "parse_transaction_text",
    "sales_sentence",
    "silver_category",
    "transaction_fields",
]
