"""Approximate jobs meet their error bounds against exact answers computed with plain Spark."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tessera.jobs import approx
from tessera.plans import approx as A
from tessera.plans import commerce as C
from tessera.plans.ratings import valid_ratings
from tessera.plans.text import word_counts
from tessera.sources.tables import read_table


def test_distinct_raters_within_five_percent(spark, sf001):
    est = approx.movie_distinct_raters_approx(spark, sf001)
    exact = valid_ratings(read_table(spark, sf001, "rating_lines")).groupBy("movie_id").agg(
        F.count_distinct("user_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    rows = est.join(exact, "movie_id").collect()
    assert len(rows) == exact.count() == est.count()
    assert all(abs(r["approx_raters"] - r["exact"]) <= 0.05 * r["exact"] for r in rows)
    assert all(r["n_ratings"] == r["n"] for r in rows)


def _rank_ok(values: list[float], v: float, q: float) -> bool:
    n = len(values)
    tol = max(1.0, 0.01 * n)
    s = sorted(values)
    ranks = [i + 1 for i, x in enumerate(s) if x == v]
    return any(abs(r - q * n) <= tol for r in ranks)


def test_median_rank_within_tolerance(spark, odd):
    for base in (odd,):
        est = {r["movie_id"]: r["approx_median"] for r in approx.movie_rating_median_approx(spark, base).collect()}
        values: dict[str, list[float]] = {}
        for r in valid_ratings(read_table(spark, base, "rating_lines")).select("movie_id", "rating").collect():
            values.setdefault(r["movie_id"], []).append(r["rating"])
        assert set(est) == set(values)
        assert all(_rank_ok(values[m], est[m], 0.5) for m in values)


def test_delay_quantiles(spark, sf001):
    est = approx.delivery_delay_quantiles_approx(spark, sf001).collect()
    pairs = C.shipping_pairs(read_table(spark, sf001, "shop_orders"), read_table(spark, sf001, "order_lines"))
    values: dict[str, list[int]] = {}
    for r in pairs.select("seller_id", "delay_days").collect():
        values.setdefault(r["seller_id"], []).append(r["delay_days"])
    assert {r["seller_id"] for r in est} == set(values)
    for r in est:
        v = values[r["seller_id"]]
        assert r["n_lines"] == len(v)
        assert _rank_ok(v, r["p50"], 0.5) and _rank_ok(v, r["p90"], 0.9) and _rank_ok(v, r["p99"], 0.99)


def test_entity_counts_within_two_percent(spark, sf001):
    exact = {r["metric"]: r["value"] for r in C.entity_counts(
        read_table(spark, sf001, "shop_orders"), read_table(spark, sf001, "customer_list"),
        read_table(spark, sf001, "order_lines")).collect()}
    est = {r["metric"]: r["value"] for r in approx.entity_counts_approx(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.02 * exact[k] for k in exact)


def test_heavy_hitters_bounds(spark, sf001):
    reviews, stop = read_table(spark, sf001, "hotel_reviews"), read_table(spark, sf001, "stopwords")
    exact = {r["word"]: r["freq"] for r in word_counts(reviews, stop).collect()}
    total = sum(exact.values())
    got = {r["word"]: r["est_freq"] for r in A.word_heavy_hitters(reviews, stop).collect()}
    assert all(w in got for w, c in exact.items() if c > 0.001 * total)
    assert all(exact[w] >= 0.0009 * total for w in got)
    assert all(abs(got[w] - exact[w]) <= 0.0001 * total for w in got)


def test_sample_estimate_is_unbiased_in_scale(spark, sf001):
    lines, products = read_table(spark, sf001, "order_lines"), read_table(spark, sf001, "products")
    full = A.category_revenue_sample(lines, products, fraction=1.0, seed=1)
    exact = {r["category"]: r["est_revenue"] for r in full.collect()}
    n_lines = {r["category"]: r["n_sampled"] for r in full.collect()}
    assert sum(n_lines.values()) == lines.distinct().count()
    half = {r["category"]: r for r in A.category_revenue_sample(lines, products, fraction=0.5, seed=2).collect()}
    for cat, r in half.items():
        # With half the lines kept, the estimate of a large category stays near the exact sum.
        if n_lines[cat] >= 200:
            assert math.isclose(r["est_revenue"], exact[cat], rel_tol=0.25)


def test_sample_counts_repeated_lines_once(spark, sf001):
    lines, products = read_table(spark, sf001, "order_lines"), read_table(spark, sf001, "products")
    once = A.category_revenue_sample(lines, products, fraction=0.3, seed=5).collect()
    again = A.category_revenue_sample(lines.union(lines), products, fraction=0.3, seed=5).collect()
    assert once and sorted(map(str, once)) == sorted(map(str, again))
