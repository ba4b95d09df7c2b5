from __future__ import annotations

import re

import numpy as np
import pytest

from tessera.llm.near_duplicates import _bands, _chunks, near_duplicate_groups
from tests.llm.conftest import ODD_TEXTS, prose


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0d]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def plain(texts, n, percent):
    """All pairs compared, then joined."""
    sets = [shingles(t, n) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80)])
def test_equals_the_comparison_of_all_pairs(documents, rng, monkeypatch, n, percent):
    monkeypatch.setattr("tessera.llm.near_duplicates.BLOCK", 40)
    texts = list(ODD_TEXTS) + ["a b c", "A  b\tc", "a b c d"]
    for size in (8, 12, 30, 60, 200, 1500):
        base = prose(rng, size).split()
        for _ in range(40 if size < 1000 else 8):
            copy = list(base)
            for _ in range(rng.randrange(1 + size // 30)):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy[:len(copy) - rng.randrange(1 + size // 10)]))
    rng.shuffle(texts)
    docs = documents(texts, code=1, bands="x", cluster=2)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(docs, shingle=n, percent=percent).collect()}
    assert found == plain(texts, n, percent)


def test_empty_table(documents):
    assert near_duplicate_groups(documents([])).count() == 0


@pytest.mark.parametrize("percent", [80, 85])
def test_sets_without_a_common_shingle_share_no_key(percent):
    firsts, differing = _bands(percent)
    numbers = np.random.default_rng(3)
    for band in range(12, 20):
        for size in {-(-percent * int(firsts[band]) // 100), int(firsts[band]), int(firsts[band + 1]) - 1}:
            one, other = (_chunks(numbers.integers(0, 1 << 63, size, np.uint64), band, int(differing[band]), percent)[0] for _ in "ab")
            assert not set(one.tolist()) & set(other.tolist()), (band, size)
