"""Words of whole texts: runs of digits, letters a-z and all characters beyond ASCII.

A-Z count as a-z; every other ASCII character separates words. Words are kept as UTF-8
bytes, in which lower-casing touches A-Z only and every byte of a character beyond ASCII is
a word byte.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa

_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")

#: The same words as a pattern for Spark's own functions, on lower-cased or other text.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a text in order; none for null."""
    return _WORDS.findall(text.lower()) if text else []


def each_text(column: pa.Array) -> Iterator[bytes | None]:
    """The texts of a string column one by one as UTF-8, so that few are in memory as objects."""
    for value in column.cast(pa.large_string()).cast(pa.large_binary()):
        yield value.as_py()
