"""Streaming and incremental jobs over the input tables.

Without ``out_dir`` each job works in a fresh folder under the session's shared folder
(``spark.checkpoint.dir``), so it processes the whole table from the start. Passing the same
``out_dir`` again resumes from the saved checkpoints and ledgers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import new_work_dir
from tessera.sources.tables import read_table
from tessera.streaming import commerce as SC
from tessera.streaming import ratings as SR
from tessera.streaming import text as ST
from tessera.streaming.store import table_stream


def _work(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or new_work_dir(spark, name)


def rating_stream_movie_stats(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running per-movie count and mean over the rating lines read as a stream."""
    work = _work(spark, out_dir, "rating_stream_movie_stats")
    return SR.running_movie_stats(spark, SR.stream_rating_lines(spark, base_dir), work)


def rating_stream_daily_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ratings per UTC day from a stream, leaving out lines more than a week late."""
    work = _work(spark, out_dir, "rating_stream_daily_counts")
    return SR.daily_counts_without_late(spark, SR.stream_rating_lines(spark, base_dir), work)


def movie_stats_shard_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-movie totals in a stored table, merged shard by shard, each shard once."""
    work = _work(spark, out_dir, "movie_stats_shard_merge")
    return SR.merge_shards(spark, read_table(spark, base_dir, "rating_lines"), work)


def order_stream_monthly_orders(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct orders per purchase month from an order stream with repeated rows."""
    work = _work(spark, out_dir, "order_stream_monthly_orders")
    return SC.monthly_orders_stream(spark, table_stream(spark, base_dir, "shop_orders"), work)


def order_latest_review_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The latest review per order kept in a stored table by idempotent merges."""
    work = _work(spark, out_dir, "order_latest_review_upsert")
    return SC.upsert_latest_reviews(spark, read_table(spark, base_dir, "order_reviews"), work)


def review_stream_word_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running word counts over annotation rows read as a stream, repeats ignored."""
    work = _work(spark, out_dir, "review_stream_word_counts")
    return ST.word_counts_stream(spark, table_stream(spark, base_dir, "hotel_reviews"),
                                 read_table(spark, base_dir, "stopwords"), work)


def aspect_sentiment_stream_windows(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rolling four-week praise and complaint per hotel aspect, from streams of annotations and posting times."""
    work = _work(spark, out_dir, "aspect_sentiment_stream_windows")
    return ST.aspect_windows_stream(spark, table_stream(spark, base_dir, "hotel_reviews"),
                                    table_stream(spark, base_dir, "review_posts"), work)
