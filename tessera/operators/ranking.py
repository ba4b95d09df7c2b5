"""Top-k, arg-max and rank with deterministic tie-breaking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """At most ``k`` rows per group, the first in ``order``; ``order`` must end in a unique tie key.

    Filtering on ``row_number`` lets Spark insert a per-partition group limit before the
    shuffle, so each group sends at most ``k`` rows per input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k).drop("_rn")


def argmax_row(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The single first row in ``order``; no row for an empty input."""
    return df.orderBy(*order).limit(1)


def competition_rank(df: DataFrame, order: Sequence[Column], limit: int | None, tie_order: Sequence[Column],
                     rank_col: str = "rank") -> DataFrame:
    """Rank rows by ``order`` (ties share a rank and leave gaps) and keep the first ``limit`` rows.

    A row's rank is 1 + the number of rows strictly before it. With a limit, only the first
    ``limit`` rows in order can be kept, and their ranks depend only on rows before them, so
    the input is cut to those rows first (a per-partition top-n, then a small merge) and
    ranked afterwards; the whole table is never sorted in one task.
    Without a limit the ranks come from a global window.
    """
    full_order = list(order) + list(tie_order)
    if limit is not None:
        head = df.orderBy(*full_order).limit(limit)
        w = Window.orderBy(*order)
        return head.withColumn(rank_col, F.rank().over(w)).orderBy(F.col(rank_col), *tie_order)
    w = Window.orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w))
