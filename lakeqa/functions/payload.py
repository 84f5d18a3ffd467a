"""Column functions for message payloads: decode, parse and encode.

Parsing follows strict JSON for the envelope: a payload counts only when its text is
exactly one JSON object, optionally surrounded by white space. Inside the object each
field is converted on its own, so a value of the wrong type nulls only that field.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeqa.schemas import TRANSACTION, TRANSACTION_AS_TEXT, TRANSACTION_COLUMNS

# Options of the JSON reader: NaN and Infinity are numbers, single quotes are not JSON.
JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
END = "__end"


def decode_text(value: Column) -> Column:
    """Bytes to text as UTF-8; every invalid byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def _if_one_object(text: Column, schema: T.StructType, give: Callable[[Column], Column]) -> Column:
    """``give(struct)`` for a ``text`` that is exactly one JSON object, else null.

    The text is wrapped as the first element of a two-element array whose second element
    holds a hash of the text. The reader only finds that hash there if it has consumed the
    whole text as one value: arrays, bare literals, several values, trailing junk and
    malformed or empty text all fail, and a text cannot close the array early with its own
    hash. A field that does not fit its type still only nulls itself.
    """
    end = F.xxhash64(text)
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{END}":'), end.cast("string"), F.lit("}]"))
    parsed = F.from_json(wrapped, T.ArrayType(T.StructType([*schema.fields, T.StructField(END, T.LongType())])), JSON_OPTIONS)
    # Bind the parse to a lambda variable so the JSON is read once per row.
    return F.transform(
        F.array(parsed),
        lambda p: F.when((F.size(p) == 2) & p.getItem(0).isNotNull() & (p.getItem(1).getField(END) == end), give(p.getItem(0))),
    ).getItem(0)


def _one_object(text: Column, schema: T.StructType) -> Column:
    def field(found: Column, name: str) -> Column:
        value = found.getField(name)
        if schema[name].dataType == T.DoubleType():
            value = _number_only(text, value, name)
        elif schema[name].dataType == T.StringType():
            value = _as_written(text, value, name)
        return value.alias(name)

    return _if_one_object(text, schema, lambda found: F.struct(*(field(found, c) for c in schema.names)))


STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def _nested(levels: int) -> str:
    """What may stand between two brackets, with up to ``levels`` more levels of brackets in it."""
    inner = rf"|[{{\[]{_nested(levels - 1)}[}}\]]" if levels else ""
    return rf'(?:[^"{{}}\[\]]++|{STRING}{inner})*+'


#: The start of an object up to one of its own members, not one of an object within; the last if a key repeats.
BEFORE_MEMBER = rf'(?s)^\s*\{{\s*(?:{STRING}\s*:\s*(?:{STRING}|[{{\[]{_nested(3)}[}}\]]|[^"{{}}\[\],]++)\s*,\s*)*'


def _number_only(text: Column, value: Column, name: str) -> Column:
    """A double field, null where it was a string: the reader takes "NaN" and the like for numbers."""
    special = F.isnan(value) | (F.abs(value) == float("inf"))
    return F.when(~(special & text.rlike(rf'{BEFORE_MEMBER}"{name}"\s*:\s*"')), value).otherwise(F.when(value.isNull(), value))


def _as_written(text: Column, value: Column, name: str) -> Column:
    """A string field as it is, or the text of a number: the reader makes 7.10 to 7.1 and 1e2 to 100.0."""
    number = F.regexp_extract(text, rf'{BEFORE_MEMBER}"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    return F.when(value.rlike(r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?$"), F.coalesce(F.nullif(number, F.lit("")), value)).otherwise(value)


def is_one_object(text: Column) -> Column:
    """True when ``text`` is a single well-formed JSON object."""
    return _if_one_object(text, T.StructType([]), lambda _: F.lit(True)).isNotNull()


def parse_transaction(text: Column) -> Column:
    """Struct of the six transaction fields; all fields null when not one object."""
    return _one_object(text, TRANSACTION)


def parse_transaction_text(text: Column) -> Column:
    """The six keys as raw JSON text; null where a key is missing or JSON null."""
    return _one_object(text, TRANSACTION_AS_TEXT)


def transaction_fields(struct_col: Column) -> list[Column]:
    """Flatten a parsed transaction struct into its six top-level columns.

    Pass a column that already holds the struct (projected in an earlier ``select``):
    extracting fields from the parse expression itself would parse once per field.
    """
    return [struct_col.getField(c).alias(c) for c in TRANSACTION_COLUMNS]


def _json_double(x: Column) -> Column:
    """A double as a bare JSON number; NaN and infinities as the words NaN and Infinity."""
    return (
        F.when(x.isNull(), F.lit("null"))
        .when(F.isnan(x), F.lit("NaN"))
        .when(x == float("inf"), F.lit("Infinity"))
        .when(x == float("-inf"), F.lit("-Infinity"))
        .otherwise(x.cast("string"))
    )


def encode_transaction(price: str = "price") -> Column:
    """One JSON object of the six fields as UTF-8 bytes.

    Null fields are written as JSON null, strings keep all Unicode, and the price is
    always a bare number (``NaN``, ``Infinity`` and ``-Infinity`` included), which the
    built-in JSON writer would quote.
    """
    others = [c for c in TRANSACTION_COLUMNS if c != price]
    body = F.to_json(F.struct(*[F.col(c) for c in others]), {"ignoreNullFields": "false"})
    return F.concat(
        F.regexp_replace(body, r"\}$", ""), F.lit(',"price":'), _json_double(F.col(price)), F.lit("}")
    ).cast("binary")
