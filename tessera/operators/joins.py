"""Join helpers.

Broadcasting is only done for a side whose row count has been checked against a bound;
beyond the bound the ordinary shuffle join is kept and adaptive execution decides at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap for a large input.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def dedup_on(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Drop identical repeated rows, hash-partitioned on ``key``.

    One shuffle does both jobs: the de-duplication runs inside the partitions, and a
    following join or aggregation on ``key`` reuses the partitioning instead of shuffling again.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.repartition(*keys).distinct()


def join_default_label(facts: DataFrame, dim: DataFrame, key: str, label: str,
                       default: str) -> DataFrame:
    """Left join that fills a missing dimension label with ``default``; unused dimension rows vanish."""
    joined = facts.join(dim.select(key, label), key, "left")
    return joined.withColumn(label, F.coalesce(F.col(label), F.lit(default)))


def remove_listed(df: DataFrame, listed: DataFrame, key: str, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
                  ) -> DataFrame:
    """Anti join: keep rows of ``df`` whose ``key`` is not in ``listed``; duplicates in ``df`` stay."""
    return df.join(bounded_broadcast(listed.select(key).distinct(), max_broadcast_rows), key, "left_anti")
