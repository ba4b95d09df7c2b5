from __future__ import annotations

from tessera.llm.lines import without_repeated_lines
from tests.llm.conftest import ODD_TEXTS

SPACE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def plain(texts):
    """Every line compared with the lines of all documents."""
    holders = {}
    for doc, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    out = {}
    for doc, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc]
        out[doc] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def result(df):
    return {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in df.collect()}


def test_equals_the_comparison_of_all_lines(documents, rng):
    menu = [f"Menu entry number {i} of the site" for i in range(30)] + ["é" * 19, "é" * 20, "short", ""]
    texts = list(ODD_TEXTS)
    for _ in range(80):
        lines = [rng.choice(menu) for _ in range(rng.randrange(1, 6))] + [f"own line {rng.random()} of the text"]
        rng.shuffle(lines)
        texts.append("\n".join(rng.choice([x, x.upper().replace("É", "é"), f" \t{x}\r"]) for x in lines))
    texts += texts[20:24]
    docs = documents(texts, line="x", version=3, n_lines="old")
    assert result(without_repeated_lines(docs)) == plain(texts)
    assert result(without_repeated_lines(docs, filter_bits=64)) == plain(texts)


def test_rows_without_id_and_repeated_rows(spark, documents):
    line = "This line is found in many documents"
    rows = spark.createDataFrame([(None, line), (1, line), (1, line), (2, line)], "doc_id bigint, text string")
    assert {r["text"] for r in without_repeated_lines(rows).collect()} == {line}
    more = rows.union(spark.createDataFrame([(3, line)], rows.schema))
    kept = [(r["doc_id"], r["text"]) for r in without_repeated_lines(more).collect()]
    assert sorted(kept, key=str) == [(1, ""), (1, ""), (2, ""), (3, line), (None, line)]
    assert without_repeated_lines(documents([])).count() == 0
