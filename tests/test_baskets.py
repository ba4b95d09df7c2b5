"""Products bought together, against a plain loop over the orders."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from tessera.plans.baskets import product_pairs


@pytest.mark.parametrize("basket_part", [2, 200])
def test_pairs_and_lift_equal_a_plain_loop(spark, basket_part):
    random.seed(5)
    rows = [(f"o{i}", f"p{random.choice('abcdefghijkÉ')}") for i in range(60) for _ in range(random.randint(1, 4))]
    rows += [("large", f"p{c}") for c in "abcdefghijkÉ"] + [("alone", "pz"), ("alone", "pz")]
    found = {(r["product_id"], r["other_product_id"]): (r["n_orders"], r["lift"])
             for r in product_pairs(spark.createDataFrame(rows, "order_id string, product_id string"), basket_part).collect()}
    baskets = {o: {p for x, p in rows if x == o} for o, _ in rows}
    sold = Counter(p for b in baskets.values() for p in b)
    pairs = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    assert {k: n for k, (n, _) in found.items()} == pairs
    for (a, b), (n, lift) in found.items():
        assert lift == pytest.approx(n * len(baskets) / (sold[a] * sold[b]))


def test_no_lines(spark):
    assert product_pairs(spark.createDataFrame([], "order_id string, product_id string")).count() == 0
