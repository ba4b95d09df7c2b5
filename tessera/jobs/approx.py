"""Approximate jobs: sketches for distinct counts and quantiles, exact heavy hitters, sampled revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import approx as A
from tessera.plans.ratings import valid_ratings
from tessera.sources.tables import read_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def movie_distinct_raters_approx(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exact rating count and sketch-estimated distinct raters per movie."""
    return A.movie_distinct_raters(valid_ratings(_t(spark, base_dir, "rating_lines")))


def movie_rating_median_approx(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exact rating count and an approximate median rating per movie."""
    return A.movie_rating_median(valid_ratings(_t(spark, base_dir, "rating_lines")))


def delivery_delay_quantiles_approx(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile carrier delay per seller."""
    return A.delivery_delay_quantiles(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "order_lines"))


def entity_counts_approx(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sketch estimates of distinct orders, customer records (NULL as one value) and sellers."""
    return A.entity_counts_approx(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "customer_list"),
                                  _t(spark, base_dir, "order_lines"))


def review_word_heavy_hitters(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Words above a small share of all non-stop tokens, with their counts."""
    return A.word_heavy_hitters(_t(spark, base_dir, "hotel_reviews"), _t(spark, base_dir, "stopwords"))


def category_revenue_sample_estimate(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                     fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Revenue per category estimated from an independent sample of order lines."""
    return A.category_revenue_sample(_t(spark, base_dir, "order_lines"), _t(spark, base_dir, "products"),
                                     fraction, seed)
