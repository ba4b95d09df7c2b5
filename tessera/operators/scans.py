"""Ordered scans split into blocks, and stacking of scalar metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prefix_max_before(df: DataFrame, group: Sequence[str], order_col: str, value: str, out: str,
                      block_size: int = 100_000) -> DataFrame:
    """Add ``out`` = the largest ``value`` among earlier rows of the same group, NULL for the first.

    ``order_col`` is an integer that orders the rows of a group (such as a line number).
    A window over a whole group would put a huge group in one task, so the scan runs in two
    levels: rows are cut into blocks of ``block_size`` consecutive ``order_col`` values, each
    block is scanned on its own, and the per-block maxima are scanned per group (a table
    with one row per block). Every task holds at most one block.
    """
    block = F.floor(F.col(order_col) / block_size)
    keyed = df.withColumn("_blk", block)
    per_block = keyed.groupBy(*group, "_blk").agg(F.max(value).alias("_blk_max"))
    w_blocks = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select(*group, "_blk", F.max("_blk_max").over(w_blocks).alias("_carry"))
    w_rows = Window.partitionBy(*group, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    within = keyed.withColumn("_in", F.max(value).over(w_rows))
    joined = within.join(carried, [*group, "_blk"], "left")
    return joined.withColumn(out, F.greatest(F.col("_in"), F.col("_carry"))).drop("_blk", "_in", "_carry")


def union_metrics(metrics: Mapping[str, DataFrame], value_col: str = "value",
                  value_type: str = "bigint") -> DataFrame:
    """Stack one-row, one-column DataFrames as ``(metric, value)`` rows in one plan."""
    parts = [df.select(F.lit(name).alias("metric"), F.col(df.columns[0]).cast(value_type).alias(value_col))
             for name, df in metrics.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def stack_columns(df: DataFrame, columns: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    """Unpivot ``columns`` of a one-row frame into ``(name, value)`` rows."""
    pairs: list[Column] = [F.struct(F.lit(c).alias(name_col), F.col(c).alias(value_col)) for c in columns]
    return df.select(F.explode(F.array(*pairs)).alias("_kv")).select(f"_kv.{name_col}", f"_kv.{value_col}")
