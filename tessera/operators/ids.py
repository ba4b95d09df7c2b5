"""Dense integer ids for the distinct values of a column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpointed


def dense_ids(values: DataFrame, col: str, out: str) -> DataFrame:
    """Map each distinct value of ``col`` to an integer id in 0..n-1 (for estimators that need ints).

    The distinct values are checkpointed sorted within their partitions, so partitions and
    row order are fixed. A row's id is its position in its partition
    (``monotonically_increasing_id`` minus the partition's base) plus the number of rows in
    earlier partitions, taken from a table with one row per partition that is broadcast.
    Everything stays in the JVM and no task sees all values.
    """
    distinct = values.select(col).distinct().sortWithinPartitions(col).transform(checkpointed)
    tagged = distinct.select(col, F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_mono"))
    sizes = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_p", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    base = F.shiftleft(F.col("_p").cast("bigint"), 33)
    ids = tagged.join(F.broadcast(offsets), "_p").select(
        col, (F.col("_off") + F.col("_mono") - base).cast("int").alias(out))
    return ids.transform(checkpointed)
