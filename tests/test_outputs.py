"""Jobs write their files below the output folder: report lines, CSV, quarantine, separate folders."""

from __future__ import annotations

import glob
import os

import pytest

from tessera.cli import jobs, main
from tessera.sources.sinks import read_csv_header
from tessera.sources.tables import read_table

# Job name -> folders it must write below the output folder.
EXPECTED = {
    "rating_line_parse": ["rating_line_parse"],
    "rating_line_quarantine": ["quarantine"],
    "movie_rating_report": ["movie_rating_report"],
    "genre_rating_report": ["genre_rating_report"],
    "movie_gender_report": ["movie_gender_report"],
    "movie_age_report": ["movie_age_report"],
    "popular_movie_ranking": ["popular_movie_ranking"],
    "genre_rating_ranking": ["genre_rating_ranking"],
    "movie_gender_means": ["movie_gender_means"],
    "movie_age_group_means": ["movie_age_group_means"],
    "occupation_rating_report": ["occupation_rating_report"],
    "yearly_rating_report": ["yearly_rating_report"],
    "review_token_table": ["review_token_table"],
    "aspect_sentiment_report": ["negative_count", "positive_count", "negative_top", "positive_top"],
    "category_sentiment_top_words": ["top5_positive_words", "top5_negative_words"],
    "category_top_words": ["category_top_words"],
    "review_word_label_report": ["frequent_word_counts", "category_counts", "aspect_counts"],
    "commerce_table_profile": [f"{t}_preview" for t in
                               ("shop_orders", "customer_list", "order_lines", "order_reviews", "products")],
    "commerce_entity_counts": ["entity_counts"],
    "orders_by_country_report": ["orders_by_country"],
    "orders_by_month_report": ["orders_by_month"],
    "review_score_report": ["review_score_mean", "review_score_histogram"],
    "category_revenue_report": ["category_revenue"],
    "product_sales_review_report": ["product_sales_reviews"],
    "shipping_delay_report": ["shipping_delay"],
    "customer_segment_report": ["customer_segments"],
    "seller_ranking_report": ["seller_ranking"],
    "commerce_csv_export": ["shop_orders", "customer_list", "order_lines", "order_reviews", "products"],
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_job_writes_its_folders(spark, odd, tmp_path, name):
    jobs()[name](spark, odd, str(tmp_path)).collect()
    for folder in EXPECTED[name]:
        assert glob.glob(os.path.join(tmp_path, folder, "part-*")), folder


def test_report_lines_end_with_best_movie(spark, odd, tmp_path):
    jobs()["movie_rating_report"](spark, odd, str(tmp_path))
    lines = spark.read.text(str(tmp_path / "movie_rating_report")).collect()
    assert lines[-1][0].startswith("Best movie: ")
    assert all(" AverageRating: " in r[0] for r in lines[:-1])


def test_preview_has_ten_rows(spark, odd, tmp_path):
    jobs()["commerce_table_profile"](spark, odd, str(tmp_path))
    schema = read_table(spark, odd, "order_reviews").schema
    assert read_csv_header(spark, str(tmp_path / "order_reviews_preview"), schema).count() == 10


def test_existing_output_is_not_replaced(spark, odd, tmp_path):
    jobs()["genre_rating_report"](spark, odd, str(tmp_path))
    with pytest.raises(Exception):
        jobs()["genre_rating_report"](spark, odd, str(tmp_path))


def test_command_line_lists_and_runs(capsys, spark, odd, tmp_path):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "genre_rating_report" in listed and "similar_movies" in listed
    main(["yearly_rating_report", "--input", odd, "--output", str(tmp_path), "--show", "0"])
    assert glob.glob(os.path.join(tmp_path, "yearly_rating_report", "part-*"))
