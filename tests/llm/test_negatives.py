from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import negatives
from tessera.llm.negatives import Anchors, cover_tree, hard_negatives, search
from tessera.llm.tables import saved

SCHEMA = "vec_id bigint, label string, embedding array<float>, rank int"


def plain_negatives(rows, is_anchor, positives=5, negatives=3):
    """The same result by comparing every anchor with every row."""
    rows = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v, _ in rows]
    out = set()
    for i, label, v in rows:
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), j, other) for j, other, w in rows if j != i)
        for p, j, _ in [x for x in scored if x[2] == label][:positives]:
            close = [x for x in scored if x[2] != label and 50 * -p <= 100 * -x[0] <= 95 * -p]
            out |= {(i, j, n, found, -p, -s) for n, (s, found, _) in enumerate(close[:negatives], 1)}
    return out


@pytest.mark.parametrize("spread", [0.02, 0.6])
def test_equals_plain_comparison(spark, spread):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(12)]
    rows = [(i, rng.choice("abb"), [x + rng.gauss(0, spread) for x in rng.choice(centres)], i) for i in range(900)]
    rows += [(900 + i, rng.choice("ab"), rows[7][2], 0) for i in range(80)] + [(990, "alone", rows[0][2], 0), (1000, "a", [0.0] * 6, 0)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    expected = plain_negatives(rows, lambda i: i % 10 == 0)
    assert len(expected) > 300
    assert {tuple(r) for r in hard_negatives(df, F.col("vec_id") % 10 == 0).collect()} == expected


def test_tree_skips_far_clusters_and_finds_the_best():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 8)) * 1000
    vectors = np.floor(centres[rng.integers(0, 20, 3000)] + rng.normal(size=(3000, 8)) * 20).astype(np.int32)
    tree = cover_tree(np.arange(3000), np.zeros(3000, np.int64), vectors)
    assert len(tree.parent) > 20 and (tree.last - tree.first).sum() == 3000
    n = np.zeros(50, np.int64)
    anchors = Anchors(n - 1, n, vectors[:50], n, n - (1 << 50), n + (1 << 50))
    anchor, row, product = search(tree, anchors, True, 4)
    exact = vectors[:50].astype(np.int64) @ vectors.astype(np.int64).T
    for i in range(50):
        expected = sorted(zip(-exact[i], range(3000), strict=True))[:4]
        assert sorted(zip(-product[anchor == i], tree.ids[row[anchor == i]], strict=True)) == expected


def test_windows_of_one_anchor_have_their_own_best_rows():
    rng = np.random.default_rng(9)
    ids, labels, vectors = rng.permutation(600), rng.integers(0, 3, 600), rng.integers(-6, 7, (600, 4)).astype(np.int32)
    tree = cover_tree(ids, labels, vectors)
    at, high = np.repeat(np.arange(30), 5), np.tile([-200, 0, 7, 30, 500], 30)
    order = rng.permutation(150)
    at, high = at[order], high[order]
    low = high - 20
    anchor, row, product = search(tree, Anchors(ids[at], labels[at], vectors[at], high, low, high), False, 3)
    exact = vectors.astype(np.int64) @ vectors.T
    for i, a in enumerate(at):
        close = (labels != labels[a]) & (exact[a] >= low[i]) & (exact[a] <= high[i])
        expected = sorted(zip(-exact[a][close], ids[close], strict=True))[:3]
        assert sorted(zip(-product[anchor == i], tree.ids[row[anchor == i]], strict=True)) == expected


def test_anchors_are_dealt_out_with_all_their_windows(spark, monkeypatch):
    plans = []

    def watched(df, purpose):
        if purpose == "anchor-blocks":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return saved(df, purpose)

    monkeypatch.setattr(negatives, "saved", watched)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 4)
    rows = [(i, "ab"[i % 2], [1.0, i / 40], 0) for i in range(40)]
    assert hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") < 9).count()
    assert len(plans) == 2 and all(0 < plan.find("Generate inline(") < plan.find("RoundRobinPartitioning") for plan in plans)


def test_rows_that_take_no_part(spark):
    rows = [(0, "a", [1.0, 0.0], 0), (1, "a", [1.0, 0.0], 0), (2, "b", [0.9, 0.0], 0), (2, "b", [0.9, 0.0], 0), (3, None, [0.9, 0.0], 0),
            (4, "b", None, 0), (5, "b", [None, 1.0], 0), (6, "b", [float("inf"), 1.0], 0), (None, "b", [0.9, 0.0], 0), (7, "b", [], 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in hard_negatives(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 58880)]
    assert hard_negatives(df, F.lit(None).cast("boolean")).count() == 0
    assert hard_negatives(df.limit(0), F.lit(True)).count() == 0
