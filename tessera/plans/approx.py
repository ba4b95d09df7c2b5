"""Approximate answers from mergeable sketches and samples.

Distinct counts use Apache DataSketches HyperLogLog sketches (``hll_sketch_agg``), which
stay in a compact sparse form for small groups, and quantiles use Spark's Greenwald-Khanna
summaries (``percentile_approx``); both are partial aggregates merged across partitions, so
a key holding a large share of rows costs one small sketch per partition.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.scans import union_metrics
from tessera.plans import commerce as C
from tessera.plans import text as T

# Log2 of the sketch size. 2^14 buckets give a relative standard error of about 0.8%, so a
# per-key estimate stays inside 5% (six standard errors); small groups are counted exactly.
LG_K_PER_KEY = 14
# 2^16 buckets (about 0.4%) for the three whole-table counts, which must be within 2%.
LG_K_TOTALS = 16
# Quantile summaries keep rank error below 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str | Column, lg_k: int) -> Column:
    """Estimated number of distinct non-NULL values, from a HyperLogLog sketch with 2^lg_k buckets."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def movie_distinct_raters(ratings: DataFrame, lg_k: int = LG_K_PER_KEY) -> DataFrame:
    """Exact rating count and estimated distinct raters per movie."""
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), approx_distinct("user_id", lg_k).alias("approx_raters"))


def movie_rating_median(ratings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact rating count and an approximate median rating per movie."""
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.percentile_approx("rating", 0.5, accuracy).alias("approx_median"))


def delivery_delay_quantiles(orders: DataFrame, lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per seller: exact line count and approximate 50th, 90th and 99th percentile carrier delay."""
    pairs = C.shipping_pairs(orders, lines)
    q = F.percentile_approx("delay_days", [0.5, 0.9, 0.99], accuracy)
    agg = pairs.groupBy("seller_id").agg(F.count(F.lit(1)).alias("n_lines"), q.alias("_q"))
    return agg.select("seller_id", "n_lines", *[F.col("_q")[i].cast("int").alias(name)
                                                for i, name in enumerate(("p50", "p90", "p99"))])


def entity_counts_approx(orders: DataFrame, customers: DataFrame, lines: DataFrame, lg_k: int = LG_K_TOTALS
                         ) -> DataFrame:
    """Estimated distinct orders, customer records (NULL as one more value) and sellers."""
    trx = F.col("customer_trx_id")
    return union_metrics({
        "orders": orders.agg(approx_distinct("order_id", lg_k)),
        "customers": customers.agg(approx_distinct(trx, lg_k) + F.max(F.when(trx.isNull(), 1).otherwise(0))),
        "sellers": lines.agg(approx_distinct("seller_id", lg_k)),
    }, value_type="double")


def word_heavy_hitters(reviews: DataFrame, stopwords: DataFrame, support: float = 0.001) -> DataFrame:
    """Words occurring more than ``support`` times the total non-stop token count, with their counts.

    Counts are combined map-side per partition, so the shuffle carries one row per word and
    partition; the reported counts are exact, which meets any count-error bound, and the
    total is a scalar subquery.
    """
    counts = T.word_counts(reviews, stopwords)
    total = counts.agg(F.sum("freq")).scalar()
    return counts.filter(F.col("freq") > total * F.lit(support)).select("word", F.col("freq").alias("est_freq"))


def category_revenue_sample(lines: DataFrame, products: DataFrame, fraction: float = 0.01, seed: int | None = None
                            ) -> DataFrame:
    """Revenue per category estimated from a Bernoulli sample of distinct order lines.

    Each line is kept with probability ``fraction`` by a seeded hash of the whole row; the kept revenue is
    scaled by ``1 / fraction``. ``n_sampled`` is the number of kept lines. Repeated rows share a hash,
    so only the sample has to be shuffled to drop them.
    """
    seed = secrets.randbits(62) if seed is None else seed
    place = F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), *lines.columns), F.lit(1 << 30))
    sampled = lines.where(place < int(fraction * (1 << 30))).distinct()
    per_product = sampled.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"),
                                                    F.sum(C.line_revenue(sampled)).alias("_rev"))
    cats = per_product.join(products.select("product_id", "product_category_name"), "product_id", "left")
    agg = cats.groupBy(F.col("product_category_name").alias("category")).agg(
        F.sum("_n").alias("n_sampled"), F.sum("_rev").alias("_rev"))
    return agg.select("category", F.col("n_sampled").cast("bigint"),
                      (F.col("_rev").cast("double") / F.lit(fraction)).alias("est_revenue"))
