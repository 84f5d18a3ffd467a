"""String functions: category normalisation, amounts and the index sentence."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

SENTENCE_PREFIX = "Total sales for category "
SENTENCE_MIDDLE = " is "

def silver_category(category: Column) -> Column:
    """Unicode lower case of the category; no trimming or other normalisation."""
    return F.lower(category)


@F.pandas_udf(StringType())
def _two_decimals(x: pd.Series) -> pd.Series:
    return x.map("{:.2f}".format)


def fixed2(x: Column) -> Column:
    """A double with exactly two decimals, rounded half-even from its exact binary value.

    2.675 gives 2.67 because the double nearest 2.675 lies below it, which the JVM's
    formatters overlook. There are no grouping separators, and non-finite values print as
    ``inf``, ``-inf`` and ``nan``. Totals have one row per category, so the trip through
    Python is short.
    """
    return F.when(x.isNotNull(), _two_decimals(x))


def sales_sentence(category: Column, total_sales: Column) -> Column:
    """``Total sales for category <category> is <total, two decimals>``; category verbatim."""
    return F.concat(F.lit(SENTENCE_PREFIX), category, F.lit(SENTENCE_MIDDLE), fixed2(total_sales))
