"""Event date of a transaction timestamp string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape after trimming: a 4 to 7 digit year, then optionally -month, then
# optionally -day; only after a day may the text go on, with 'T' or a space.
DATE_PREFIX = r"(?s)^[0-9]{4,7}(-[0-9]{1,2}(-[0-9]{1,2}([T ].*)?)?)?\z"

# Leading and trailing white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def event_date(timestamp: Column) -> Column:
    """Calendar date at the start of ``timestamp``; null when it cannot be read.

    Missing month or day count as 1, a zone suffix is ignored rather than applied,
    and an impossible calendar date (30 February) gives null instead of an error.
    The shape check rejects signed years, which the lenient cast would accept.
    """
    trimmed = F.regexp_replace(timestamp, _EDGE_SPACE, "")
    return F.when(trimmed.rlike(DATE_PREFIX), trimmed.try_cast("date"))
