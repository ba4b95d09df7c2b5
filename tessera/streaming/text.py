"""Streaming counts over hotel reviews: words, and praise and complaint over time."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from tessera.functions.text import tokens
from tessera.operators.joins import bounded_broadcast
from tessera.plans.text import SENTIMENTS, clean_word_list
from tessera.streaming.store import batch_log_writer, latest_per_key, read_batch_log


def word_counts_stream(spark: SparkSession, reviews_stream: DataFrame, stopwords: DataFrame, work_dir: str
                       ) -> DataFrame:
    """Running non-stop word counts over annotation rows, ignoring rows identical to an earlier row.

    De-duplication state keeps the row's short fields and a SHA-256 digest of the review
    text instead of the text itself. Tokens are counted in a stateful aggregation written
    to an update log keyed by micro-batch.
    """
    keyed = reviews_stream.withColumn("_text_key", F.sha2(F.col("review"), 256))
    distinct_rows = keyed.dropDuplicates(["id", "category", "aspect", "sentiment", "_text_key"])
    words = distinct_rows.select(F.explode(tokens("review")).alias("word"))
    kept = words.join(bounded_broadcast(clean_word_list(stopwords)), "word", "left_anti")
    counts = kept.groupBy("word").agg(F.count(F.lit(1)).alias("freq"))
    log_dir = os.path.join(work_dir, "word_counts_log")
    q = (counts.writeStream.outputMode("update").foreachBatch(batch_log_writer(log_dir))
         .option("checkpointLocation", os.path.join(work_dir, "checkpoints", "word_counts"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return latest_per_key(read_batch_log(spark, log_dir, counts.schema), ["word"])


def aspect_windows_stream(spark: SparkSession, annotations_stream: DataFrame, posts_stream: DataFrame, work_dir: str) -> DataFrame:
    """Praise and complaint per aspect in windows of four weeks, one beginning each Monday, from two streams.

    An annotation belongs to the time its review was posted. Either can arrive first, with any time between, so the
    join keeps the short fields of all rows in its state and no watermark drops any. Each micro-batch writes the
    counts of its new pairs to a log under its own number, where a repeated batch replaces itself;
    the counts of all batches add up to the result, after any number of restarts.
    """
    labelled = annotations_stream.where(F.col("sentiment").isin(*SENTIMENTS)).select("id", "aspect", "sentiment")
    posted = posts_stream.where("posted_at is not null").select("id", "posted_at")
    log_dir = os.path.join(work_dir, "aspect_windows_log")
    write = batch_log_writer(log_dir)

    def count(pairs: DataFrame, batch_id: int) -> None:
        # Windows are counted from 1970-01-01, a Thursday.
        window = F.window("posted_at", "28 days", "7 days", "4 days")["start"].cast("date")
        write(pairs.groupBy(window.alias("window_start"), "aspect").agg(*[
            F.count(F.when(F.col("sentiment") == s, 1)).alias(f"n_{s}") for s in ("positive", "negative")]), batch_id)

    q = (labelled.join(posted, "id").writeStream.outputMode("append").foreachBatch(count)
         .option("checkpointLocation", os.path.join(work_dir, "checkpoints", "aspect_windows"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    schema = _parse_datatype_string("window_start date, aspect string, n_positive bigint, n_negative bigint")
    return read_batch_log(spark, log_dir, schema).groupBy("window_start", "aspect").agg(
        F.sum("n_positive").alias("n_positive"), F.sum("n_negative").alias("n_negative"))
