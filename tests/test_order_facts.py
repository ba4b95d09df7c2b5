"""The stored table of orders: later runs replace rows, and unknown orders go to quarantine."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.jobs.commerce import order_fact_table
from tessera.sources.tables import COMMERCE_TABLES, read_table
from tessera.streaming.store import PartitionedTable, VersionedTable
from tests.conftest import as_multiset


def test_second_run_replaces_rows(spark, sf001, tmp_path):
    tables, out = str(tmp_path / "in"), str(tmp_path / "out")
    for name in COMMERCE_TABLES:
        os.makedirs(tables, exist_ok=True)
        os.symlink(os.path.join(sf001, f"{name}.parquet"), os.path.join(tables, f"{name}.parquet"))
    first = as_multiset(order_fact_table(spark, tables, out).collect())
    assert as_multiset(order_fact_table(spark, tables, out).collect()) == first

    # Some orders turn out to be of another month, and the last month is gone.
    orders = read_table(spark, sf001, "shop_orders")
    ts = F.col("order_purchase_timestamp")
    moved = F.when(F.col("order_id") < "4", ts - F.expr("interval 40 days")).otherwise(ts)
    later = orders.where(ts < "2024-12-01").withColumn("order_purchase_timestamp", moved)
    os.unlink(os.path.join(tables, "shop_orders.parquet"))
    later.write.parquet(os.path.join(tables, "shop_orders.parquet"))
    again = order_fact_table(spark, tables, out)
    assert as_multiset(again.collect()) == as_multiset(order_fact_table(spark, tables, str(tmp_path / "new")).collect())
    assert again.count() == later.select("order_id").distinct().count()

    lines = read_table(spark, sf001, "order_lines")
    known = {r[0] for r in later.select("order_id").collect()}
    held = VersionedTable(spark, f"{out}/quarantine/order_lines", lines.schema).read()
    assert held.count() == sum(r[0] not in known for r in lines.select("order_id").collect()) > 0


def test_a_commit_replaces_only_its_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), spark.createDataFrame([], "x string, year int, month int").schema, ["year", "month"])
    assert table.read().count() == 0

    def commit(rows, **how):
        table.commit(spark.createDataFrame(rows, table.schema), **how)
        return sorted(map(tuple, table.read().collect()), key=str)

    assert commit([("a", 2024, 1), ("b", 2024, 2), ("c", None, None)]) == [("a", 2024, 1), ("b", 2024, 2), ("c", None, None)]
    assert commit([("d", 2024, 2), ("e", 2024, 2)]) == [("a", 2024, 1), ("c", None, None), ("d", 2024, 2), ("e", 2024, 2)]
    assert commit([]) == [("a", 2024, 1), ("c", None, None), ("d", 2024, 2), ("e", 2024, 2)]
    # What a stopped commit leaves isn't seen.
    spark.createDataFrame([("x", 2024, 1)], table.schema).write.partitionBy("year", "month").parquet(str(tmp_path / "data" / "commit=stopped"))
    assert len(table.read().collect()) == 4
    assert commit([("f", 2025, 1)], replace_all=True) == [("f", 2025, 1)]
