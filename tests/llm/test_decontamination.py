from __future__ import annotations

import re

from pyspark.sql import functions as F

from tessera.llm.decontamination import benchmark_hits, covered
from tests.llm.conftest import ODD_TEXTS, prose

_WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return _WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_hits(docs, items):
    """Every window compared with every position."""
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item)
    sizes = {len(k) for k in windows}
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if (items_here := windows.get(tuple(w[i:i + n]))) is not None:
                    hit.update(range(i, i + n))
                    found |= items_here
        out[doc] = (len(w), len(hit), sorted(str(x) for x in found if x is not None))
    return out


def found(docs, items):
    rows = benchmark_hits(docs, items).withColumn("n_hit", covered(F.col("spans"))).collect()
    return {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in rows}


def test_equals_the_comparison_of_all_windows(spark, documents, rng):
    items = [prose(rng, n, 50) for n in (1, 3, 5, 9, 10, 11, 14, 40, 80)] + [None, "", "a b c d e f g h i j k", "é ü"]
    texts = list(ODD_TEXTS) + ["a a b c d e f g h i j k k", "a b c d e f g h i x j k"]
    for i in range(60):
        words_of_item = (items[i % 9] or "").split()
        low = rng.randrange(len(words_of_item))
        texts.append(" ".join([prose(rng, rng.randrange(30)), *words_of_item[low:low + rng.randrange(4, 40)], prose(rng, 5)]))
    texts += texts[-3:]
    pairs = list(enumerate(items))
    bench = spark.createDataFrame(pairs, "item_id bigint, text string")
    docs = documents(texts, gram=1, id="x", seeds=0)
    assert found(docs, bench) == plain_hits(list(enumerate(texts)), pairs)


def test_empty_tables(spark, documents):
    bench = spark.createDataFrame([(1, "a b c")], "item_id bigint, text string")
    assert found(documents([]), bench) == {}
    assert found(documents(["a b c"]), bench.limit(0)) == {0: (3, 0, [])}
