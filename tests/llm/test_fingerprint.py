from __future__ import annotations

import re

from pyspark.sql import functions as F

from tessera.llm.fingerprint import fingerprint, likeness
from tests.llm.conftest import ODD_TEXTS, prose


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_likeness_estimates_shared_shingles(spark, rng):
    pairs = []
    for i in range(120):
        words = prose(rng, rng.randrange(6, 600)).split()
        other = words[:len(words) - len(words) * (i % 10) // 10] + prose(rng, 1 + i % 40).split()
        pairs.append((i, " ".join(words), " ".join(other)))
    rows = spark.createDataFrame(pairs, "i int, a string, b string").select(
        "i", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("found")).collect()
    errors = []
    for row in rows:
        a, b = shingles(pairs[row["i"]][1]), shingles(pairs[row["i"]][2])
        errors.append(row["found"] - len(a & b) / len(a | b))
    assert abs(sum(errors) / len(errors)) < 0.015
    assert max(map(abs, errors)) < 0.16


def test_odd_texts_are_like_themselves_only(documents):
    rows = documents(ODD_TEXTS).select("text", fingerprint(F.col("text")).alias("f")).select(
        "text", "f", likeness(F.col("f"), F.col("f")).alias("own"), likeness(F.col("f"), fingerprint(F.lit("other"))).alias("other"))
    for row in rows.collect():
        has_words = bool(re.search(r"[^\W_]", row["text"] or ""))
        assert len(row["f"]) == (512 if has_words else 0)
        assert row["own"] == 1 and row["other"] < 0.05
