"""Review-text jobs: labelled hotel-review annotations and the stop list."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import text as T
from tessera.sources.sinks import sink_delimited
from tessera.sources.tables import read_table

# Declared schema of the annotation table, used when it is read from text.
REVIEW_COLUMNS = ("id", "review", "category", "aspect", "sentiment")


def _reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "hotel_reviews").select(
        F.col("id").cast("bigint"), *[F.col(c).cast("string") for c in REVIEW_COLUMNS[1:]])


def _stop(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stopwords")


def stopword_list(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stop list cleaned of carriage returns, blanks and duplicates."""
    return T.clean_word_list(_stop(spark, base_dir))


def review_token_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per non-stop token of each distinct annotation; written tab-separated."""
    out = T.review_token_table(_reviews(spark, base_dir), _stop(spark, base_dir))
    if out_dir:
        sink_delimited(out, os.path.join(out_dir, "review_token_table"))
    return out


def frequent_review_words(spark: SparkSession, base_dir: str, out_dir: str | None = None, threshold: int = 500
                          ) -> DataFrame:
    """Non-stop words occurring more than ``threshold`` times over distinct reviews."""
    return T.frequent_words(_reviews(spark, base_dir), _stop(spark, base_dir), threshold)


def review_category_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Annotation rows per review category, repeats included."""
    return T.label_counts(_reviews(spark, base_dir), "category")


def review_aspect_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Annotation rows per review aspect, repeats included."""
    return T.label_counts(_reviews(spark, base_dir), "aspect")


def aspect_sentiment_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts per (sentiment, aspect) with the top aspect flagged; counts and tops go to separate folders."""
    out = T.aspect_sentiment_counts(_reviews(spark, base_dir))
    if out_dir:
        for s in T.SENTIMENTS:
            part = out.filter(F.col("sentiment") == s)
            sink_delimited(part.select("aspect", "total"), os.path.join(out_dir, f"{s}_count"))
            sink_delimited(part.filter("is_top").select("aspect", "total"), os.path.join(out_dir, f"{s}_top"))
    return out


def top_aspect_by_sentiment(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The most praised and the most criticised aspect by raw annotation count."""
    return T.top_aspect_by_sentiment(_reviews(spark, base_dir))


def category_sentiment_top_words(spark: SparkSession, base_dir: str, out_dir: str | None = None, k: int = 5
                                 ) -> DataFrame:
    """Top non-stop words per category for positive and for negative annotations."""
    out = T.category_sentiment_top_words(_reviews(spark, base_dir), _stop(spark, base_dir), k)
    if out_dir:
        for s in T.SENTIMENTS:
            sink_delimited(out.filter(F.col("sentiment") == s).drop("sentiment"),
                           os.path.join(out_dir, f"top{k}_{s}_words"))
    return out


def category_top_words(spark: SparkSession, base_dir: str, out_dir: str | None = None, k: int = 5) -> DataFrame:
    """Top non-stop words per review category; written tab-separated."""
    out = T.category_top_words(_reviews(spark, base_dir), _stop(spark, base_dir), k)
    if out_dir:
        sink_delimited(out, os.path.join(out_dir, "category_top_words"))
    return out


def aspect_top_words(spark: SparkSession, base_dir: str, out_dir: str | None = None, k: int = 5) -> DataFrame:
    """Top non-stop words per review aspect."""
    return T.aspect_top_words(_reviews(spark, base_dir), _stop(spark, base_dir), k)


def review_word_stats(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per word: total occurrences and distinct reviews using it."""
    return T.review_word_stats(_reviews(spark, base_dir), _stop(spark, base_dir))


def review_word_label_report(spark: SparkSession, base_dir: str, out_dir: str | None = None, threshold: int = 500
                             ) -> DataFrame:
    """Frequent words, category counts and aspect counts as one report; three folders."""
    out = T.review_word_label_report(_reviews(spark, base_dir), _stop(spark, base_dir), threshold)
    if out_dir:
        for report in ("frequent_word", "category", "aspect"):
            sink_delimited(out.filter(F.col("report") == report).select("name", "total"),
                           os.path.join(out_dir, f"{report}_counts"))
    return out


def category_sentiment_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Positive, negative and all annotation rows per category."""
    return T.category_sentiment_counts(_reviews(spark, base_dir))


def review_annotation_checks(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts of repeated, incomplete, unlabelled and decomposed annotation rows."""
    return T.annotation_checks(_reviews(spark, base_dir))


def review_sentiment_lexicon(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """How strongly each non-stop review word points to praise or to complaint."""
    return T.sentiment_lexicon(_reviews(spark, base_dir), _stop(spark, base_dir))


def review_sentiment_by_category_month(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Share of positive annotations per category and month of posting."""
    return T.category_sentiment_by_month(_reviews(spark, base_dir), read_table(spark, base_dir, "review_posts"))
