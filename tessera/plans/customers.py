"""Persons behind the customer records: when they first bought, and whether they came back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.plans.commerce import PURCHASE_TS


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """How many persons of each cohort, the month of their first purchase, bought again so many months later.

    Months are counted through (12 a year), and a person's set of them stays small however much they buy.
    """
    month = F.year(PURCHASE_TS) * 12 + F.month(PURCHASE_TS) - 1
    bought = orders.where(F.col(PURCHASE_TS).isNotNull()).select("customer_trx_id", month.alias("month")).distinct()
    people = customers.where("subscriber_id is not null").select("customer_trx_id", "subscriber_id").distinct()
    months = bought.join(people, "customer_trx_id").groupBy("subscriber_id").agg(F.collect_set("month").alias("months"))
    active = months.select(F.array_min("months").alias("first"), F.explode("months").alias("month")).groupBy("first", "month").agg(
        F.count("*").alias("n_active"))
    # All persons of a cohort are active in its first month.
    size = F.first("n_active").over(Window.partitionBy("first").orderBy("month"))
    return active.withColumn("cohort_size", size).select(
        F.floor(F.col("first") / 12).cast("int").alias("cohort_year"), (F.col("first") % 12 + 1).alias("cohort_month"),
        (F.col("month") - F.col("first")).alias("months_since"), "cohort_size", "n_active",
        (F.col("n_active") / F.col("cohort_size")).alias("retention"))
