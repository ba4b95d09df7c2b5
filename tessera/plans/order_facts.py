"""One wide row per order, for analyses that would otherwise repeat the same joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import whole_part_score
from tessera.functions.time import calendar_days_between
from tessera.plans.commerce import PURCHASE_TS, distinct_lines, distinct_orders, line_revenue
from tessera.streaming.commerce import keep_latest_reviews


def order_facts(orders: DataFrame, lines: DataFrame, reviews: DataFrame, customers: DataFrame) -> DataFrame:
    """Per order: purchase month, status, customer country, lines, value, score of the latest review and lateness.

    Lines and reviews are reduced to one row per order before they are joined, all partitioned by ``order_id``.
    ``units`` is 0 without lines; ``order_value`` is NULL if no line has both price and freight. A customer record
    that is listed with several countries takes the smallest. Lines and reviews of unknown orders are left out; see
    :func:`of_unknown_orders`.
    """
    ts = F.col(PURCHASE_TS)
    lines = distinct_lines(lines)
    per_order = lines.groupBy("order_id").agg(F.count("*").alias("units"), F.sum(line_revenue(lines)).cast("double").alias("order_value"))
    scores = keep_latest_reviews(reviews).select("order_id", whole_part_score("review_score").alias("review_score"))
    countries = customers.where("customer_trx_id is not null").groupBy("customer_trx_id").agg(F.min("customer_country").alias("country"))
    late = calendar_days_between("order_delivered_customer_date", "order_estimated_delivery_date").alias("vs_estimate_days")
    known = distinct_orders(orders).select("order_id", "customer_trx_id", F.year(ts).alias("year"), F.month(ts).alias("month"),
                                           "order_status", late)
    joined = known.join(per_order, "order_id", "left").join(scores, "order_id", "left").join(countries, "customer_trx_id", "left")
    return joined.select("order_id", "year", "month", "order_status", "country", F.coalesce("units", F.lit(0)).alias("units"),
                         "order_value", "review_score", "vs_estimate_days")


def of_unknown_orders(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Rows whose ``order_id`` is NULL or names no order."""
    return rows.join(orders.select("order_id").distinct(), "order_id", "left_anti").select(rows.columns)
