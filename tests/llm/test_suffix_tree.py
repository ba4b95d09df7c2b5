from __future__ import annotations

import math
import os
import re
from collections import Counter

from tessera.llm.suffix_tree import END, fit_suffix_tree, score_texts
from tests.llm.conftest import ODD_TEXTS, prose


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0d]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")), END]


def test_base_scores_and_better_scores_of_new_text(documents, rng):
    def text():
        return " ".join(rng.choice(["of the house", "in a garden", "by the river", prose(rng, 2)]) for _ in range(rng.randrange(90)))
    seen, new = [text() for _ in range(150)] + [None, ""], [text() for _ in range(40)] + ODD_TEXTS + ["new new new"]
    tree, counts = fit_suffix_tree(documents(seen))
    assert tree.rest.any()
    known = Counter(t for s in seen for t in tokens(s))
    total = sum(known.values())
    rows = {r["doc_id"]: r for r in score_texts(documents(new, token=1, row="x"), tree, counts).collect()}
    for i, s in enumerate(new):
        expected = sum(math.log10((known[t] + 1) / (total + len(known) + 1)) for t in tokens(s))
        assert math.isclose(rows[i]["base_score"], expected, rel_tol=1e-9)
        assert rows[i]["n_tokens"] == len(tokens(s)) and rows[i]["n_known"] == sum(known[t] > 0 for t in tokens(s))
    assert sum(r["score"] for r in rows.values()) > 0.8 * sum(r["base_score"] for r in rows.values())


def test_words_after_a_text_sum_to_one(documents, rng):
    seen = ["a b c", "a b d", "a b c", "x b e"] * 60
    tree, counts = fit_suffix_tree(documents(seen))
    assert tree.rest.any()
    words = ["a", "b", "c", "d", "e", "x", "unseen"]
    for start in ("", "a", "a b", "x b"):
        texts = [f"{start} {w}" for w in words] + [start]
        scores = [r["score"] for r in score_texts(documents(texts), tree, counts).orderBy("doc_id").collect()]
        # The share of all texts that begin with ``start``: the sum over what follows, and directly.
        total = 10 ** scores[-1]
        for w, s in zip(words, scores, strict=False):
            total += 10 ** (s - _end_score(tree, tokens(f"{start} {w}")[:-1]))
        prefix = 10 ** (scores[-1] - _end_score(tree, tokens(start)[:-1]))
        assert math.isclose(total / prefix, 1, rel_tol=1e-6)


def _end_score(tree, words):
    """Score of the end after ``words``, from the tree itself."""
    import numpy as np
    import pyarrow as pa

    from tessera.llm import arrays
    from tessera.llm.suffix_tree import _find, _runs, _stream
    (_, data, offsets), = arrays.text_slices(pa.array([" ".join(words)]))
    score = tree.unseen
    runs = [keys[-1:] for keys, _ in _runs(*_stream(data, offsets), tree.depth + 1) if len(keys)]
    contexts = [keys[-2:-1] for keys, _ in _runs(*_stream(data, offsets), tree.depth) if len(keys) > 1]
    for found, weights in ((runs, tree.own), (contexts, tree.rest)):
        at = _find(tree.keys, np.concatenate([np.zeros(0, np.uint64), *found]))
        score += weights[at[at >= 0]].sum()
    return float(score)


def test_rare_contexts_count_in_a_large_corpus(documents, rng):
    # "left" is one word in 15,000, and always has the same successor.
    tree, weights = fit_suffix_tree(documents([prose(rng, 500) for _ in range(240)] + ["left right"] * 8))
    row, = score_texts(documents(["left right"]), tree, weights).collect()
    assert row["score"] > row["base_score"] + 3


def test_scores_do_not_depend_on_what_is_broadcast(documents, rng):
    seen = documents([" ".join(rng.choice(["of the house", "in a garden", prose(rng, 2, 50)]) for _ in range(60)) for _ in range(90)])
    all_shared, none_shared = ([tuple(r) for r in score_texts(seen, *fit_suffix_tree(seen, shared=s)).orderBy("doc_id").collect()]
                               for s in (0.0, 2.0))
    for a, b in zip(all_shared, none_shared, strict=True):
        assert a[:3] == b[:3] and all(math.isclose(x, y, rel_tol=1e-9) for x, y in zip(a[3:], b[3:], strict=True))


def test_no_training_text(documents):
    tree, counts = fit_suffix_tree(documents([]))
    row, = score_texts(documents(["a b"]), tree, counts).collect()
    assert (row["n_tokens"], row["n_known"], row["base_score"], row["score"]) == (3, 0, 0, 0)


def test_scores_need_no_shuffle_of_all_rare_runs_at_once(documents, rng, monkeypatch):
    import tessera.llm.suffix_tree as module
    seen = documents([" ".join(rng.choice(["of the house", "in a garden", prose(rng, 2, 50)]) for _ in range(60)) for _ in range(90)])
    tree, weights = fit_suffix_tree(seen, shared=2.0)
    written = []

    def saved(rows, purpose):
        written.append((purpose, real(rows, purpose)))
        return written[-1][1]
    real = module.saved
    monkeypatch.setattr(module, "saved", saved)
    assert score_texts(seen, tree, weights).count() == 90
    known = [rows.agg({"more_known": "sum"}).first()[0] for purpose, rows in written if purpose == "rare-scores"]
    assert len(known) > 1 and max(known) < 0.7 * sum(known)


def test_only_weights_and_scores_stay_on_disk(documents, rng, monkeypatch):
    import tessera.llm.suffix_tree as module
    written = []

    def saved(rows, purpose):
        written.append((purpose, real(rows, purpose)))
        return written[-1][1]
    real = module.saved
    monkeypatch.setattr(module, "saved", saved)
    seen = documents([prose(rng, 60, 50) for _ in range(40)])
    assert score_texts(seen, *fit_suffix_tree(seen)).count() == 40
    left = {purpose for purpose, rows in written if any(os.path.exists(f.removeprefix("file://")) for f in rows.inputFiles())}
    assert left == {"tree-weights", "rare-scores"}


def test_scores_do_not_depend_on_the_number_of_buckets(documents, rng, monkeypatch):
    import tessera.llm.suffix_tree as module
    seen = documents([" ".join(rng.choice(["of the house", "in a garden", prose(rng, 2, 50)]) for _ in range(60)) for _ in range(90)])

    def scores():
        return [tuple(r) for r in score_texts(seen, *fit_suffix_tree(seen, shared=2.0)).orderBy("doc_id").collect()]
    one = scores()
    monkeypatch.setattr(module, "BUCKET_TOKENS", 1000)
    monkeypatch.setattr(module, "_LOOKED_UP", 50)
    monkeypatch.setattr(module, "_TOGETHER", 300)
    for a, b in zip(one, scores(), strict=True):
        assert a[:3] == b[:3] and all(math.isclose(x, y, rel_tol=1e-9) for x, y in zip(a[3:], b[3:], strict=True))
