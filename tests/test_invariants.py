"""Laws that hold between results, and results that do not depend on how the input is partitioned."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.plans import commerce as C
from tessera.plans import ratings as R
from tessera.plans import text as T
from tessera.sources.tables import read_table
from tests.conftest import as_multiset


def test_label_totals_equal_row_count(spark, odd):
    reviews, stop = read_table(spark, odd, "hotel_reviews"), read_table(spark, odd, "stopwords")
    report = T.review_word_label_report(reviews, stop)
    totals = {r["report"]: r["t"] for r in report.groupBy("report").agg(F.sum("total").alias("t")).collect()}
    assert totals["category"] == totals["aspect"] == reviews.count()


def test_histogram_sums_to_movie_counts(spark, odd):
    valid = R.valid_ratings(read_table(spark, odd, "rating_lines"))
    hist = R.movie_rating_histogram(valid).groupBy("movie_id").agg(F.sum("n_ratings").alias("n"))
    stats = R.movie_rating_stats(valid, read_table(spark, odd, "movies")).select("movie_id", "n_ratings")
    assert as_multiset(hist.collect()) == as_multiset(stats.collect())


def test_monthly_totals_equal_distinct_orders(spark, odd):
    orders = read_table(spark, odd, "shop_orders")
    total = C.orders_by_month(orders).agg(F.sum("total_orders")).first()[0]
    assert total == orders.select("order_id").distinct().count()


def test_parse_and_quarantine_partition_the_lines(spark, odd):
    lines = read_table(spark, odd, "rating_lines")
    valid = R.valid_ratings(lines).select("shard", "line_no")
    rejected = R.rejected_rating_lines(lines).select("shard", "line_no")
    both = valid.unionByName(rejected)
    assert both.count() == lines.count() == both.distinct().count()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    lines, movies = read_table(spark, sf001, "rating_lines"), read_table(spark, sf001, "movies")
    reviews, stop = read_table(spark, sf001, "hotel_reviews"), read_table(spark, sf001, "stopwords")
    order_lines = read_table(spark, sf001, "order_lines")
    for parts in (1, 13):
        base_g = R.genre_rating_report(R.valid_ratings(lines), movies)
        moved_g = R.genre_rating_report(R.valid_ratings(lines.repartition(parts)), movies.repartition(parts))
        assert as_multiset(base_g.collect()) == as_multiset(moved_g.collect())
        base_t = T.category_top_words(reviews, stop)
        moved_t = T.category_top_words(reviews.repartition(parts), stop)
        assert as_multiset(base_t.collect()) == as_multiset(moved_t.collect())
        base_s = C.seller_ranking(order_lines)
        moved_s = C.seller_ranking(order_lines.repartition(parts))
        assert base_s.collect() == moved_s.collect()
        base_l = R.late_rating_lines(R.valid_ratings(lines))
        moved_l = R.late_rating_lines(R.valid_ratings(lines.repartition(parts)), block_size=97)
        assert as_multiset(base_l.collect()) == as_multiset(moved_l.collect())
