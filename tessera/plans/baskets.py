"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_pairs(lines: DataFrame, basket_part: int = 200) -> DataFrame:
    """Pairs of products that share an order, in how many orders, and how much more often than by chance.

    ``lift`` is the number of shared orders divided by what independent products would share. Pairs are made by a
    join of each order with itself. In an order of more than ``basket_part`` products, each product goes to one of
    several parts and meets copies of all products there, so a very large order is spread over tasks.
    """
    baskets = lines.select("order_id", "product_id").where("order_id is not null and product_id is not null").distinct()
    large = baskets.groupBy("order_id").count().where(F.col("count") > basket_part).select(
        "order_id", F.ceil(F.col("count") / basket_part).alias("parts"))
    dealt = baskets.join(large, "order_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    one = dealt.select("order_id", F.pmod(F.xxhash64("product_id"), "parts").alias("part"), "product_id")
    other = dealt.select("order_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                         F.col("product_id").alias("other_product_id"))
    pairs = one.join(other, ["order_id", "part"]).where("product_id < other_product_id").groupBy("product_id", "other_product_id").agg(
        F.count("*").alias("n_orders"))

    sold = baskets.groupBy("product_id").agg(F.count("*").cast("double").alias("n"))
    other_sold = sold.select(F.col("product_id").alias("other_product_id"), F.col("n").alias("other_n"))
    orders = lines.agg(F.count_distinct("order_id").cast("double")).scalar()
    return pairs.join(sold, "product_id").join(other_sold, "other_product_id").select(
        "product_id", "other_product_id", "n_orders", (F.col("n_orders") * orders / (F.col("n") * F.col("other_n"))).alias("lift"))
