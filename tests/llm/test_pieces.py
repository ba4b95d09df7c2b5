from __future__ import annotations

import os

import pyarrow as pa
import pytest

from tessera.llm.pieces import SPACE, Pieces, decode_pieces, encode_pieces, load_pieces
from tests.llm.conftest import ODD_TEXTS, prose


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_equals_the_library_and_decodes_back(documents, spark, sf001, rng, path):
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    texts = [*ODD_TEXTS, "  two  spaces ", "aaaaaaaaaaaaaaa", " ", "end ", " a  b   c  ", " " * 150, "你好 world", "tab\t\ttab", *[prose(rng, 50) for _ in range(20)]]
    texts += [r["text"] for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).limit(150).collect()]
    pieces = load_pieces(path)
    rows = decode_pieces(encode_pieces(documents(texts, decoded=1), pieces), pieces).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["pieces"] == model.encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "")


def test_unigram_model_takes_the_best_path():
    # A made-up vocabulary in which the greedy choice of "ab" is worse than "a" + "bc".
    scores = {"a": -1.0, "ab": -1.5, "bc": -1.0, "c": -4.0, "b": -4.0}
    ids = {p: i for i, p in enumerate(scores)}
    model = Pieces(ids, scores, [100 + b for b in range(256)], [p.encode() for p in scores], False, 2)
    assert [p.tolist() for p in model.symbols(["abc", "", "ab"])] == [[ids["a"], ids["bc"], ids["ab"]], [2, 0, 1]]
    space = [100 + b for b in SPACE.encode()]
    assert model.encode(pa.array(["abc", "aé", None])).to_pylist() == [
        [*space, ids["a"], ids["bc"]], [*space, ids["a"], 100 + 0xC3, 100 + 0xA9], []]
