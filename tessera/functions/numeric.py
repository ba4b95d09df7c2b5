"""Tolerant number parsing and exact half-up rounding.

Spark 4 runs with ANSI mode on, where a bad ``cast`` raises. These helpers validate text
with a pattern first and then use ``try_cast``, so a malformed value becomes NULL instead
of failing the job. Rounding of ratios is done in integers, which is exact, instead of
rounding a double that may sit just below a half.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, and optionally a point followed by more digits: 4, 4.0, -0.5.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Optional sign and digits.
SIGNED_INTEGER = r"^[+-]?[0-9]+$"
# Sign and whole part of a plain decimal number, capturing the whole part with its sign.
WHOLE_PART = r"^([+-]?[0-9]+)(\.[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_part_score(text: Column | str, lo: int = 1, hi: int = 5) -> Column:
    """Integer score from text such as ' 5', '4.0' or '5.9' (fraction cut off), NULL unless in [lo, hi].

    The text is trimmed of whitespace first; anything that is not a plain decimal number is NULL.
    """
    from tessera.functions.text import strip_ws
    trimmed = strip_ws(_col(text))
    whole = F.regexp_extract(trimmed, WHOLE_PART, 1)
    value = F.when(trimmed.rlike(WHOLE_PART), whole.try_cast("int"))
    return F.when(value.between(lo, hi), value)


def money(value: Column | str) -> Column:
    """A double amount as an exact DECIMAL(18,2); the cast rounds half up to whole cents."""
    return _col(value).try_cast("decimal(18,2)")


def half_up_ratio(num: Column, den: Column, scale: int = 2) -> Column:
    """``num / den`` rounded half up to ``scale`` decimals, for integers ``num >= 0`` and ``den > 0``.

    Computed as ``floor((2 * num * 10^scale + den) / (2 * den))`` with exact integer steps;
    the result is returned as a double. NULL when ``den`` is 0 or NULL.
    """
    factor = 10 ** scale
    top = num.cast("bigint") * (2 * factor) + den.cast("bigint")
    bottom = den.cast("bigint") * 2
    quotient = ((top - F.pmod(top, bottom)) / bottom).cast("bigint")
    return F.when(den > 0, quotient / F.lit(float(factor)))
