"""Operator behaviour: size-checked broadcast, co-partitioned de-duplication, ranks, prefix scans."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators.joins import bounded_broadcast, dedup_on, join_default_label, remove_listed
from tessera.operators.ranking import competition_rank, top_k_per_group
from tessera.operators.scans import prefix_max_before, union_metrics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_below_the_bound(spark):
    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    hinted = bounded_broadcast(small, 100)._jdf.queryExecution().analyzed().toString().lower()
    kept = bounded_broadcast(big, 100)._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" in hinted
    assert "broadcast" not in kept


def test_dedup_shares_the_join_shuffle(spark):
    left = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "k string, v int")
    right = spark.createDataFrame([("a", "x"), ("b", "y"), ("b", "y")], "k string, w string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = dedup_on(left, "k").join(dedup_on(right, "k"), "k")
        plan = _plan(joined)
        assert sorted(tuple(r) for r in joined.collect()) == [("a", 1, "x"), ("b", 2, "y")]
        assert plan.count("Exchange hashpartitioning") == 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_default_label_and_anti_join(spark):
    facts = spark.createDataFrame([("1",), ("2",), ("2",)], "id string")
    dim = spark.createDataFrame([("1", "One"), ("3", "Three")], "id string, label string")
    got = sorted(tuple(r) for r in join_default_label(facts, dim, "id", "label", "Unknown").collect())
    assert got == [("1", "One"), ("2", "Unknown"), ("2", "Unknown")]
    kept = remove_listed(facts, dim, "id")
    assert sorted(r[0] for r in kept.collect()) == ["2", "2"]


def test_rank_with_and_without_limit(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 3), ("d", 1)], "k string, v int")
    limited = competition_rank(df, [F.desc("v")], 3, [F.asc("k")], "r").collect()
    assert [(r["k"], r["r"]) for r in limited] == [("a", 1), ("b", 1), ("c", 3)]
    full = sorted((r["k"], r["r"]) for r in competition_rank(df, [F.desc("v")], None, [F.asc("k")], "r").collect())
    assert full == [("a", 1), ("b", 1), ("c", 3), ("d", 4)]


def test_top_k_per_group_breaks_ties(spark):
    df = spark.createDataFrame([("g", "x", 2), ("g", "y", 2), ("g", "z", 1), ("h", "w", 1)], "g string, w string, n int")
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], [F.desc("n"), F.asc("w")], 1).collect())
    assert got == [("g", "x", 2), ("h", "w", 1)]


def test_prefix_max_across_blocks(spark):
    rows = [("s", i, v) for i, v in enumerate([5, 3, 9, 1, 2, 10, 4], start=1)]
    df = spark.createDataFrame(rows, "g string, n long, v long")
    got = sorted((r["n"], r["m"]) for r in prefix_max_before(df, ["g"], "n", "v", "m", block_size=2).collect())
    assert got == [(1, None), (2, 5), (3, 5), (4, 9), (5, 9), (6, 9), (7, 10)]


def test_union_metrics(spark):
    one = spark.range(3).agg(F.count(F.lit(1)))
    two = spark.range(5).agg(F.count(F.lit(1)))
    got = sorted(tuple(r) for r in union_metrics({"a": one, "b": two}).collect())
    assert got == [("a", 3), ("b", 5)]


def test_dense_ids_are_a_permutation(spark):
    from tessera.operators.ids import dense_ids
    values = spark.createDataFrame([(f"v{i % 37}",) for i in range(500)], "v string").repartition(5)
    ids = dense_ids(values, "v", "i").collect()
    assert sorted(r["i"] for r in ids) == list(range(37))
    assert len({r["v"] for r in ids}) == 37
