"""Text expressions: whitespace trimming, case codes and word tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters (category L) or numbers (category N).
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# Whitespace characters trimmed from fields: space, tab, line feed, vertical tab, form feed
# and carriage return (the same set as the regular-expression class \s).
WHITESPACE = " \t\n\x0b\f\r"


def strip_ws(col: Column | str) -> Column:
    """Trim every kind of outer whitespace; plain ``trim`` removes spaces only."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def upper_code(col: Column | str) -> Column:
    """Trim and upper-case a short code such as a gender letter."""
    return F.upper(strip_ws(col))


def tokens(text: Column | str) -> Column:
    """Lower-case the text and split it into word tokens, in order; NULL text gives NULL.

    Characters that are neither letters nor numbers separate tokens, including combining
    marks, so text in decomposed Unicode (NFD) splits accented words apart.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(col), F.lit(TOKEN_PATTERN), 0)
