"""Reading the named input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The input tables of the three domains.
TABLE_NAMES = (
    "rating_lines", "movies", "raters", "occupations",
    "hotel_reviews", "review_posts", "stopwords",
    "shop_orders", "order_lines", "order_reviews", "products", "customer_list",
)

COMMERCE_TABLES = ("shop_orders", "customer_list", "order_lines", "order_reviews", "products")


def table_path(base_dir: str, name: str) -> str:
    """Where the table ``name`` lives below ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` as stored."""
    return spark.read.parquet(table_path(base_dir, name))
