"""Banding and rule labels as chained ``when`` expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four age bands by inclusive upper bound: up to 18, 19-35, 36-50, and 51 or over.
FOUR_BAND_BOUNDS = (18, 35, 50)
FOUR_BAND_LABELS = ("0-18", "18-35", "35-50", "50+")
# Five age bands by inclusive upper bound: up to 17, 18-24, 25-34, 35-44, and 45 or over.
FIVE_BAND_BOUNDS = (17, 24, 34, 44)
FIVE_BAND_LABELS = ("<18", "18-24", "25-34", "35-44", "45+")


def bucketize(value: Column | str, upper_bounds: Sequence[int], labels: Sequence[str]) -> Column:
    """Label of the first band whose inclusive upper bound holds the value; NULL stays NULL.

    ``labels`` has one more entry than ``upper_bounds``: the open top band.
    """
    if len(labels) != len(upper_bounds) + 1:
        raise ValueError("labels needs one entry more than upper_bounds")
    v = F.col(value) if isinstance(value, str) else value
    expr = F.when(v.isNull(), F.lit(None).cast("string"))
    for bound, label in zip(upper_bounds, labels):
        expr = expr.when(v <= bound, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def age_band_four(age: Column | str) -> Column:
    """Four bands: '0-18', '18-35', '35-50', '50+' (NULL stays NULL)."""
    return bucketize(age, FOUR_BAND_BOUNDS, FOUR_BAND_LABELS)


def age_band_five(age: Column | str) -> Column:
    """Five bands: '<18', '18-24', '25-34', '35-44', '45+' (NULL stays NULL)."""
    return bucketize(age, FIVE_BAND_BOUNDS, FIVE_BAND_LABELS)


def first_matching_label(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """Label of the first rule whose condition holds, else ``default``."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
