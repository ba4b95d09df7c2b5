"""Physical-plan checks: pushed filters, broadcast anti join, group limits, no Python in plain analyses."""

from __future__ import annotations

from tessera.jobs import commerce, ratings, text


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(commerce.category_revenue_report(spark, sf001))
    assert "PushedFilters: [IsNotNull(order_purchase_timestamp), GreaterThanOrEqual(order_purchase_timestamp" in plan


def test_stop_words_are_a_broadcast_anti_join(spark, sf001):
    plan = plan_text(text.review_token_table(spark, sf001))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_top_k_uses_group_limit(spark, sf001):
    plan = plan_text(text.category_top_words(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_no_python_in_relational_jobs(spark, sf001):
    for df in (ratings.movie_rating_report(spark, sf001), ratings.genre_rating_report(spark, sf001),
               commerce.customer_segment_report(spark, sf001), text.frequent_review_words(spark, sf001)):
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_parsing_is_code_generated(spark, sf001):
    plan = ratings.rating_line_parse(spark, sf001)._jdf.queryExecution().executedPlan()
    assert "WholeStageCodegen" in plan.getClass().getName() or "*(" in plan.toString()


def test_movie_profile_shuffles_years_and_one_sum_of_ratings(spark, sf001):
    nodes = plan_text(ratings.movie_rating_profile(spark, sf001)).split("\n")
    partial = next(line for line in nodes if "HashAggregate" in line and "user_id" in line and "partial_" in line and "rating" in line)
    assert partial.count("partial_sum") == 1 and "partial_avg" not in partial and "epoch_s" not in partial
