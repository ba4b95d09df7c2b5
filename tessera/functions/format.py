"""Number formatting for report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_decimals(value: Column) -> Column:
    """Two fixed decimals, halves rounded up (4.125 gives '4.13')."""
    return F.format_string("%.2f", F.round(value, 2))


def two_decimals_or_na(value: Column) -> Column:
    """Like :func:`two_decimals`, but 'NA' for NULL (``format_string`` alone would print 'nu')."""
    return F.when(value.isNull(), F.lit("NA")).otherwise(two_decimals(value))
