from __future__ import annotations

import re

from tessera.llm.repeated_passages import repeated_passages
from tests.llm.conftest import ODD_TEXTS, prose


def plain(texts):
    """Word positions inside 50-word windows that occur at two places, by comparing all windows."""
    places = {}
    for doc, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").lower())
        for i in range(len(words) - 49):
            places.setdefault(tuple(words[i:i + 50]), []).append((doc, i))
    return {(d, min(at)[0], i + k) for at in places.values() if len(at) > 1 for d, i in at for k in range(50)}


def test_equals_the_comparison_of_all_windows(documents, rng):
    shared = [prose(rng, n) for n in (49, 50, 51, 70, 120, 400)]
    texts = list(ODD_TEXTS) + [shared[0], shared[0], shared[1], "same " * 80]
    for i in range(60):
        texts.append(" ".join([prose(rng, rng.randrange(60)), shared[i % 6], prose(rng, rng.randrange(30))]))
    texts += [shared[3] + " x " + shared[3], texts[20]]
    rows = repeated_passages(documents(texts, at=1, head="x")).collect()
    assert {(r["doc_id"], r["source_id"], r["start_word"] + k) for r in rows for k in range(r["n_words"])} == plain(texts)
    assert repeated_passages(documents([])).count() == 0
