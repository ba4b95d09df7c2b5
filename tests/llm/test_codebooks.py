from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tessera.llm.codebooks import compress_vectors


def plain_codes(vectors, parts, size, rounds):
    """The same codebooks by comparing every part with every entry, one at a time."""
    whole = np.array([[math.floor(256 * float(x)) for x in v] for v in vectors]).reshape(len(vectors), parts, -1)
    books = [[list(map(int, v)) for v in whole[:size, p]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((int(a) - b) ** 2 for a, b in zip(part, entry, strict=True)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            held = {}
            for v in whole[:, p]:
                held.setdefault(nearest(v, book)[1], []).append(v)
            for i, vs in held.items():
                book[i] = [int(sum(map(int, c))) // len(vs) for c in zip(*vs, strict=True)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in whole]
    return books, [(bytes(i for _, i in f), sum(d for d, _ in f)) for f in found]


@pytest.mark.parametrize("rounds", [0, 2, 5])
def test_codes_equal_plain_comparison(spark, rounds):
    rng = random.Random(rounds)
    centres = [[rng.uniform(-1, 1) for _ in range(12)] for _ in range(30)]
    vectors = [[float(np.float32(x + rng.gauss(0, 0.1))) for x in rng.choice(centres)] for _ in range(500)]
    vectors += [vectors[3]] * 40 + [[1000.0 * x for x in vectors[5]], [0.0] * 12]
    books, expected = plain_codes(vectors, 4, 20, rounds)
    rows = spark.createDataFrame([(i, v, "clash", 1.5) for i, v in enumerate(vectors)],
                                 "vec_id int, embedding array<float>, code string, row double").repartition(5)
    found, codebooks = compress_vectors(rows, parts=4, size=20, rounds=rounds)
    assert found.columns == ["vec_id", "row", "code", "error"]
    assert codebooks.entries.tolist() == books
    assert [(bytes(r["code"]), r["error"]) for r in found.orderBy("vec_id").collect()] == expected


def test_unusable_vectors_are_left_out(spark):
    good, schema = [0.5, -0.001], "vec_id int, embedding array<float>"
    bad = [None, [], [None, 1.0], [float("nan"), 0.0], [0.0, float("-inf")]]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate([*bad, good, good])], schema)
    found, books = compress_vectors(rows, parts=2)
    assert sorted((r["vec_id"], bytes(r["code"]), r["error"]) for r in found.collect()) == [(5, b"\0\0", 0), (6, b"\0\0", 0)]
    assert books.entries.tolist() == [[[128], [128]], [[-1], [-1]]]
    empty, books = compress_vectors(rows.where("vec_id < 5"), parts=2)
    assert empty.columns == found.columns and empty.count() == 0 and books.entries.size == 0
    with pytest.raises(ValueError, match="one length"):
        compress_vectors(spark.createDataFrame([(1, [1.0] * 3)], schema), parts=2)
