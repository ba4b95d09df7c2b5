"""Streaming and incremental rating jobs."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.functions.time import epoch_utc_date
from tessera.plans.ratings import LATE_AFTER_SECONDS, classify_rating_lines, valid_ratings
from tessera.session import checkpointed
from tessera.streaming.store import VersionedTable, read_batch_log, table_stream


def running_movie_stats(spark: SparkSession, lines_stream: DataFrame, work_dir: str) -> DataFrame:
    """Per-movie count and mean over a stream of raw rating lines; malformed lines go to a quarantine sink.

    One streaming query reads the source once. For each micro-batch it writes the rejected
    lines to ``quarantine/batch_id=<id>`` and the batch's per-movie (count, sum) to an update
    log under the same batch id; a replayed batch overwrites its own partitions, so nothing
    is lost or counted twice across a stop and restart (the checkpoint records the batches
    done). Returns the totals over all batches: one row per movie.
    """
    classified = classify_rating_lines(lines_stream)
    quarantine_dir = os.path.join(work_dir, "quarantine")
    log_dir = os.path.join(work_dir, "movie_stats_log")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        (batch.filter(F.col("reason").isNotNull()).select("shard", "line_no", "line", "reason")
         .write.mode("overwrite").parquet(os.path.join(quarantine_dir, f"batch_id={batch_id}")))
        (batch.filter(F.col("reason").isNull()).groupBy("movie_id")
         .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
         .write.mode("overwrite").parquet(os.path.join(log_dir, f"batch_id={batch_id}")))
        batch.unpersist()

    q = (classified.writeStream.outputMode("append").foreachBatch(write)
         .option("checkpointLocation", os.path.join(work_dir, "checkpoints", "movie_stats"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    from pyspark.sql.types import _parse_datatype_string
    partials = read_batch_log(spark, log_dir, _parse_datatype_string("movie_id string, n bigint, s double"))
    return partials.groupBy("movie_id").agg(F.sum("n").alias("n_ratings"),
                                            (F.sum("s") / F.sum("n")).alias("avg_rating"))


LATE_OUTPUT_SCHEMA = ("shard string, line_no bigint, user_id string, movie_id string, rating double, "
                      "epoch_s bigint, max_seen_epoch_s bigint, is_late boolean")


def _mark_late(late_after: int):
    def mark(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """Flag lines whose time is more than ``late_after`` below the largest earlier time in the shard.

        The state holds the shard's largest time so far. Lines of one shard within one
        micro-batch are put in line order; earlier micro-batches hold earlier lines.
        """
        pdf = pd.concat(list(batches), ignore_index=True).sort_values("line_no", kind="stable")
        seen = state.get[0] if state.exists else None
        epochs = pdf["epoch_s"].to_numpy(dtype="int64")
        running = np.maximum.accumulate(epochs)
        before = np.empty(len(epochs), dtype="float64")
        before[0] = np.nan if seen is None else seen
        before[1:] = running[:-1]
        if seen is not None:
            before[1:] = np.maximum(before[1:], seen)
        late = (before - epochs) > late_after
        pdf["max_seen_epoch_s"] = pd.array(np.where(np.isnan(before), None, before), dtype="Int64")
        pdf["is_late"] = late
        newest = int(running[-1]) if seen is None else max(int(seen), int(running[-1]))
        state.update((newest,))
        yield pdf[["shard", "line_no", "user_id", "movie_id", "rating", "epoch_s", "max_seen_epoch_s", "is_late"]]
    return mark


def daily_counts_without_late(spark: SparkSession, lines_stream: DataFrame, work_dir: str,
                              late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Ratings per UTC day from a stream, leaving out lines more than ``late_after`` behind their shard.

    A stateful operator keyed by shard keeps the largest time seen; each micro-batch's late
    lines go to a side output and the kept lines' per-day partial sums to an update log,
    both keyed by micro-batch id. Returns the totals per day.
    """
    valid = valid_ratings(lines_stream)
    marked = valid.groupBy("shard").applyInPandasWithState(
        _mark_late(late_after), LATE_OUTPUT_SCHEMA, "max_seen long", "append", GroupStateTimeout.NoTimeout)
    late_dir = os.path.join(work_dir, "late_lines")
    daily_dir = os.path.join(work_dir, "daily_partials")

    def write(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        (df.filter("is_late").drop("is_late", "rating")
         .withColumn("lateness_s", F.col("max_seen_epoch_s") - F.col("epoch_s"))
         .write.mode("overwrite").parquet(os.path.join(late_dir, f"batch_id={batch_id}")))
        (df.filter(~F.col("is_late")).groupBy(epoch_utc_date("epoch_s").alias("day"))
         .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
         .write.mode("overwrite").parquet(os.path.join(daily_dir, f"batch_id={batch_id}")))
        df.unpersist()

    q = (marked.writeStream.outputMode("append").foreachBatch(write)
         .option("checkpointLocation", os.path.join(work_dir, "checkpoints", "daily"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    partials = read_batch_log(spark, daily_dir, _daily_schema())
    return partials.groupBy("day").agg(F.sum("n").alias("n_ratings"), (F.sum("s") / F.sum("n")).alias("avg_rating"))


def _daily_schema():
    from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType
    return StructType([StructField("day", DateType()), StructField("n", LongType()), StructField("s", DoubleType())])


MOVIE_TOTALS_SCHEMA = "movie_id string, rating_sum double, n_ratings bigint, last_shard string"


def merge_shards(spark: SparkSession, lines: DataFrame, store_dir: str) -> DataFrame:
    """Add each shard's valid ratings to a stored per-movie table, one shard at a time in name order.

    Per-(shard, movie) sums come from one distributed pass over all lines; the merges then
    run shard by shard against the stored table. A shard recorded in the table's ledger is
    skipped, so merging it again, or rerunning after a stop, changes nothing. Returns the
    final table with ``avg_rating``.
    """
    from pyspark.sql.types import _parse_datatype_string
    table = VersionedTable(spark, store_dir, _parse_datatype_string(MOVIE_TOTALS_SCHEMA))
    partials = (valid_ratings(lines).groupBy("shard", "movie_id")
                .agg(F.sum("rating").alias("s"), F.count(F.lit(1)).alias("n")).transform(checkpointed))
    shards = sorted(r[0] for r in partials.select("shard").distinct().collect())
    for shard in shards:
        merge_one_shard(table, partials, shard)
    final = table.read()
    return final.select("movie_id", "rating_sum", "n_ratings", (F.col("rating_sum") / F.col("n_ratings"))
                        .alias("avg_rating"), "last_shard")


def merge_one_shard(table: VersionedTable, partials: DataFrame, shard: str) -> bool:
    """Upsert one shard's per-movie sums; False when the shard was already merged."""
    if shard in {item for item, _ in table.ledger()}:
        return False
    part = partials.filter(F.col("shard") == shard).select("movie_id", "s", "n")
    current = table.read()
    merged = current.join(part, "movie_id", "full_outer").select(
        "movie_id",
        (F.coalesce("rating_sum", F.lit(0.0)) + F.coalesce("s", F.lit(0.0))).alias("rating_sum"),
        (F.coalesce("n_ratings", F.lit(0)) + F.coalesce("n", F.lit(0))).cast("bigint").alias("n_ratings"),
        F.when(F.col("n").isNotNull(), F.greatest(F.coalesce("last_shard", F.lit(shard)), F.lit(shard)))
        .otherwise(F.col("last_shard")).alias("last_shard"))
    table.commit(merged, shard)
    return True


def stream_rating_lines(spark: SparkSession, base_dir: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """The rating-line table read as a file stream."""
    return table_stream(spark, base_dir, "rating_lines", max_files_per_trigger)
