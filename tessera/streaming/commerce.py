"""Streaming and incremental commerce jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from tessera.streaming.store import VersionedTable, batch_log_writer, latest_per_key, read_batch_log


def monthly_orders_stream(spark: SparkSession, orders_stream: DataFrame, work_dir: str) -> DataFrame:
    """Distinct orders per purchase month from a stream that repeats order rows.

    ``dropDuplicates`` keeps every order id seen in the checkpointed state (no watermark,
    because a repeat may come arbitrarily late), and the monthly counts are a stateful
    aggregation in update mode written to an update log keyed by micro-batch.
    """
    ts = F.col("order_purchase_timestamp")
    counts = (orders_stream.dropDuplicates(["order_id"])
              .groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
              .agg(F.count(F.lit(1)).alias("total_orders")))
    log_dir = os.path.join(work_dir, "monthly_orders_log")
    q = (counts.writeStream.outputMode("update").foreachBatch(batch_log_writer(log_dir))
         .option("checkpointLocation", os.path.join(work_dir, "checkpoints", "monthly_orders"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return latest_per_key(read_batch_log(spark, log_dir, counts.schema), ["year", "month"])


REVIEW_KEEP_SCHEMA = "order_id string, review_id string, review_score string, review_answer_timestamp timestamp_ntz"


def keep_latest_reviews(rows: DataFrame) -> DataFrame:
    """One row per order: latest answer time (NULL loses), then greatest review_id, then greatest score text.

    A ``max`` over an ordered struct, so it is a partial aggregate (combined map-side) and
    taking it again over its own output changes nothing.
    """
    ts, score = F.col("review_answer_timestamp").cast("timestamp_ntz"), F.col("review_score")
    key = F.struct(ts.isNotNull().alias("k1"), ts.alias("k2"), F.col("review_id").alias("k3"),
                   score.isNotNull().alias("k4"), score.alias("k5"), F.col("review_id").alias("review_id"),
                   score.alias("review_score"), ts.alias("review_answer_timestamp"))
    best = rows.groupBy("order_id").agg(F.max(key).alias("_b"))
    return best.select("order_id", "_b.review_id", "_b.review_score", "_b.review_answer_timestamp")


def upsert_latest_reviews(spark: SparkSession, reviews: DataFrame, store_dir: str) -> DataFrame:
    """Merge review rows into a stored table keyed by order_id.

    :func:`keep_latest_reviews` decides between stored and new rows, so reviews may arrive in any
    order and any number of runs, and merging the same rows again changes nothing.
    """
    table = VersionedTable(spark, store_dir, _parse_datatype_string(REVIEW_KEEP_SCHEMA))
    rows = reviews.select("order_id", "review_id", "review_score",
                          F.col("review_answer_timestamp").cast("timestamp_ntz").alias("review_answer_timestamp"))
    table.commit(keep_latest_reviews(table.read().unionByName(rows)), "reviews")
    return table.read()
