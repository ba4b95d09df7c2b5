"""Web-shop jobs: orders, order lines, reviews, products and customer records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import commerce as C
from tessera.plans.baskets import product_pairs
from tessera.plans.customers import cohort_retention
from tessera.plans.order_facts import of_unknown_orders, order_facts
from tessera.session import new_work_dir
from tessera.sources.sinks import read_csv_header, sink_csv_header
from tessera.sources.tables import COMMERCE_TABLES, read_table
from tessera.streaming.store import PartitionedTable, VersionedTable


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def _csv(out: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    if out_dir:
        sink_csv_header(out, os.path.join(out_dir, name))
    return out


def commerce_table_profile(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           preview_rows: int = 10) -> DataFrame:
    """One row per column of each commerce table: name, 1-based position and type as read.

    With ``out_dir`` a ``preview_rows``-row preview of each table is written as headed CSV.
    """
    rows = []
    for name in COMMERCE_TABLES:
        df = _t(spark, base_dir, name)
        for pos, field in enumerate(df.schema.fields, start=1):
            rows.append((name, field.name, pos, field.dataType.simpleString()))
        if out_dir:
            sink_csv_header(df, os.path.join(out_dir, f"{name}_preview"), limit=preview_rows)
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, data_type string")


def commerce_entity_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct orders, customer records (NULL counted once) and sellers; CSV with a header."""
    out = C.entity_counts(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "customer_list"),
                          _t(spark, base_dir, "order_lines"))
    return _csv(out, out_dir, "entity_counts")


def orders_by_country_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct orders per customer country, most first; CSV with a header."""
    out = C.orders_by_country(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "customer_list"))
    return _csv(out, out_dir, "orders_by_country")


def orders_by_month_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct orders per purchase year and month; CSV with a header."""
    return _csv(C.orders_by_month(_t(spark, base_dir, "shop_orders")), out_dir, "orders_by_month")


def review_score_clean(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Review rows whose score text has a whole part from 1 to 5, with that score."""
    return C.valid_reviews(_t(spark, base_dir, "order_reviews"))


def review_score_mean(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean of the valid review scores, half up to two decimals."""
    return C.review_score_mean(_t(spark, base_dir, "order_reviews"))


def review_score_histogram(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number of review rows per valid score."""
    return C.review_score_histogram(_t(spark, base_dir, "order_reviews"))


def review_score_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Histogram of valid scores with the overall mean; mean and histogram as two CSV files."""
    reviews = _t(spark, base_dir, "order_reviews")
    if out_dir:
        sink_csv_header(C.review_score_mean(reviews), os.path.join(out_dir, "review_score_mean"))
        sink_csv_header(C.review_score_histogram(reviews), os.path.join(out_dir, "review_score_histogram"))
    return C.review_score_report(reviews)


def review_creation_parse(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Creation times read from text (with or without seconds) and whole hours to the answer."""
    return C.review_creation_times(_t(spark, base_dir, "order_reviews"))


def category_revenue_report(spark: SparkSession, base_dir: str, out_dir: str | None = None, year: int = 2024
                            ) -> DataFrame:
    """Exact revenue per product category for one purchase year; CSV with a header."""
    out = C.category_revenue(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "order_lines"),
                             _t(spark, base_dir, "products"), year)
    return _csv(out, out_dir, "category_revenue")


def product_sales_review_report(spark: SparkSession, base_dir: str, out_dir: str | None = None, limit: int = 100
                                ) -> DataFrame:
    """Units sold and mean valid score per product, top products by units; CSV."""
    out = C.product_sales_reviews(_t(spark, base_dir, "order_lines"), _t(spark, base_dir, "order_reviews"),
                                  _t(spark, base_dir, "products"), limit)
    return _csv(out, out_dir, "product_sales_reviews")


def shipping_delay_report(spark: SparkSession, base_dir: str, out_dir: str | None = None, limit: int = 100
                          ) -> DataFrame:
    """Order lines handed to the carrier latest against their deadline; CSV."""
    out = C.shipping_delay(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "order_lines"), limit)
    return _csv(out, out_dir, "shipping_delay")


def customer_segment_report(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            key: str = "customer_trx_id", vip_orders: int = 5, frequent_orders: int = 3,
                            high_value: float = 200, limit: int | None = 200) -> DataFrame:
    """Orders, mean value, span, frequency and rule segment per customer key; CSV."""
    out = C.customer_segments(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "order_lines"),
                              _t(spark, base_dir, "customer_list"), key, vip_orders, frequent_orders, high_value,
                              limit)
    return _csv(out, out_dir, "customer_segments")


def subscriber_segments(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customer segments per person (subscriber_id) instead of per order record."""
    return customer_segment_report(spark, base_dir, out_dir, key="subscriber_id")


def seller_ranking_report(spark: SparkSession, base_dir: str, out_dir: str | None = None, limit: int = 200
                          ) -> DataFrame:
    """Sellers ranked by exact revenue, then distinct orders; CSV with a header."""
    return _csv(C.seller_ranking(_t(spark, base_dir, "order_lines"), limit), out_dir, "seller_ranking")


def category_monthly_revenue(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines and exact revenue per product category and purchase month."""
    return C.category_monthly_revenue(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "order_lines"),
                                      _t(spark, base_dir, "products"))


def seller_delivery_performance(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per seller, how often and how late lines reach the carrier after the deadline."""
    return C.seller_delivery_performance(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "order_lines"))


def country_monthly_orders(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct orders per customer country and purchase month."""
    return C.country_monthly_orders(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "customer_list"))


def order_fulfilment_times(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per order, calendar days from purchase to approval, carrier and delivery, and versus the estimate."""
    return C.order_fulfilment_times(_t(spark, base_dir, "shop_orders"))


def monthly_delivery_stats(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per purchase month: delivered orders, late share and mean delivery days."""
    return C.monthly_delivery_stats(_t(spark, base_dir, "shop_orders"))


def delivery_lateness_scores(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean valid review score by days delivered after the estimate."""
    return C.delivery_lateness_scores(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "order_reviews"))


def review_words_by_score(spark: SparkSession, base_dir: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """Most frequent comment words for each valid review score."""
    return C.review_words_by_score(_t(spark, base_dir, "order_reviews"), k)


def seller_category_revenue(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines and exact revenue per seller and product category."""
    return C.seller_category_revenue(_t(spark, base_dir, "order_lines"), _t(spark, base_dir, "products"))


def country_revenue_summary(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct orders, persons and exact revenue per customer country."""
    return C.country_revenue_summary(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "order_lines"),
                                     _t(spark, base_dir, "customer_list"))


def order_status_monthly(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct orders per purchase month and order status."""
    return C.order_status_monthly(_t(spark, base_dir, "shop_orders"))


def commerce_validation_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows failing integrity checks across the commerce tables, every check listed."""
    return C.validation_report(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "order_lines"),
                               _t(spark, base_dir, "order_reviews"), _t(spark, base_dir, "products"),
                               _t(spark, base_dir, "customer_list"))


def commerce_csv_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each commerce table as headed CSV, read it back with the table's schema and compare.

    Each table's folder below ``out_dir`` replaces the one an earlier export wrote there.
    Without ``out_dir`` the files go to a fresh folder under the session's shared folder.
    The comparison is a distributed multiset difference in both directions.
    """
    target = out_dir or new_work_dir(spark, "commerce_csv_export")
    rows = []
    for name in COMMERCE_TABLES:
        df = _t(spark, base_dir, name)
        path = os.path.join(target, name)
        sink_csv_header(df, path, mode="overwrite")
        back = read_csv_header(spark, path, df.schema)
        n_written = back.count()
        same = (n_written == df.count() and back.exceptAll(df).isEmpty() and df.exceptAll(back).isEmpty())
        rows.append((name, n_written, bool(same)))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, round_trip_ok boolean")


def seller_monthly_ranking(spark: SparkSession, base_dir: str, out_dir: str | None = None, k: int = 10
                           ) -> DataFrame:
    """Top sellers of each purchase month by revenue, then distinct orders."""
    return C.seller_monthly_ranking(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "order_lines"), k)


def order_fact_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One wide row per order in a stored table split by purchase month; a later run replaces the earlier rows.

    Lines and reviews of unknown orders go to ``quarantine`` beside the table.
    """
    root = out_dir or new_work_dir(spark, "order_fact_table")
    orders, lines, reviews = (_t(spark, base_dir, n) for n in ("shop_orders", "order_lines", "order_reviews"))
    for name, rows in (("order_lines", lines), ("order_reviews", reviews)):
        VersionedTable(spark, f"{root}/quarantine/{name}", rows.schema).commit(of_unknown_orders(rows, orders), name)
    facts = order_facts(orders, lines, reviews, _t(spark, base_dir, "customer_list"))
    table = PartitionedTable(spark, root, facts.schema, ["year", "month"])
    table.commit(facts, replace_all=True)
    return table.read()


def products_bought_together(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pairs of products that share orders, and how much more often than by chance."""
    return product_pairs(_t(spark, base_dir, "order_lines"))


def customer_cohort_retention(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Persons who bought again, by month of first purchase and months since."""
    return cohort_retention(_t(spark, base_dir, "shop_orders"), _t(spark, base_dir, "customer_list"))
