"""Made-up documents that the tests of this folder share."""

from __future__ import annotations

import random

import pytest

DOC_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

#: Texts at the edges: missing, empty, blank, one word, no letters, non-ASCII, combining marks,
#: a very long word and characters outside the basic plane.
ODD_TEXTS = [None, "", " ", "\n\n", "one", "... 123 !!", "ÄÖ ü é\tx y", "é café Aİ", "x" * 5000, "😀 a😀b 😀", "a\r\nb\x0bc"]


def prose(rng: random.Random, n: int, vocabulary: int = 4000) -> str:
    """``n`` invented words with some line breaks, capitals and punctuation."""
    out = []
    for _ in range(n):
        word = f"w{int(vocabulary * rng.random() ** 2)}"
        out.append(rng.choice([word, word, word.upper(), word + ",", word + ".\n"]))
    return " ".join(out)


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture
def documents(spark):
    """Make a documents table of the given texts, ids 0, 1, ...; more columns may clash with names in use."""
    def make(texts, start: int = 0, **more):
        rows = [(start + i, t, "en", "s", None) for i, t in enumerate(texts)]
        df = spark.createDataFrame(rows, DOC_SCHEMA).repartition(3)
        from pyspark.sql import functions as F
        return df.withColumns({k: F.lit(v) for k, v in more.items()})
    return make
