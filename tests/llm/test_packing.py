from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.packing import pack_pieces, plan_sequences, token_pieces
from tests.llm.conftest import ODD_TEXTS, prose

WORD_TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def check_packing(rows, size):
    """Sequences hold their pieces without gaps or overlaps; returns how many there are."""
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= size
    return len(sequences)


@pytest.mark.parametrize("seed", range(6))
def test_plan_places_every_piece_and_wastes_little(seed):
    rng = random.Random(seed)
    size = rng.choice([7, 64, 2048])
    counts = np.zeros(size + 1, np.int64)
    for _ in range(rng.choice([1, 50, 20000])):
        counts[1 + int(size * rng.random() ** rng.choice([1, 3]))] += 1
    rows = []
    plan = plan_sequences(counts)
    for n in range(1, size + 1):
        runs = [r for r in plan if r[0] == n]
        firsts = [int(r[1]) for r in runs] + [int(counts[n])]
        assert firsts == sorted(firsts) and (not runs or firsts[0] == 0)
        for (_, first, times, sequence, offset), after in zip(runs, firsts[1:], strict=True):
            rows += [{"sequence_id": sequence + i // times, "offset": offset + i % times * n, "length": n} for i in range(after - first)]
    assert len(rows) == counts.sum()
    least = -(-int(counts @ np.arange(size + 1)) // size)
    large = counts[size // 2 + 1:].sum()
    assert check_packing(rows, size) <= 1.03 * max(least, large) + 1


def test_smallest_piece_gives_way_to_two_that_fit_better():
    # Greedy filling takes 60 and 30 of 100; 20 and 20 fill the sequence in place of the 30.
    counts = np.bincount([60, 30, 20, 20], minlength=101)
    assert {(n, s) for n, _, _, s, _ in plan_sequences(counts).tolist()} == {(60, 0), (20, 0), (30, 1)}


@pytest.mark.skipif(not os.path.exists(WORD_TOKENIZER), reason="needs a tokenizer file")
def test_tokens_are_those_of_the_library_and_pack_whole(documents, rng):
    texts = [*ODD_TEXTS, "It's <|endoftext|> don't we\u0085x\x1cy", *[prose(rng, rng.randrange(1, 60)) for _ in range(80)], prose(rng, 900)]
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    docs = documents(texts, length=5, piece=1, part=2, row=3)
    packed = pack_pieces(token_pieces(docs, WORD_TOKENIZER, size=128), size=128).withColumn("crc", F.crc32("ids")).collect()
    found = {}
    for r in sorted(packed, key=lambda r: (r["doc_id"], r["piece"])):
        ids = found.setdefault(r["doc_id"], [])
        assert (r["piece"] * 128, r["length"]) == (r["start"], len(r["ids"]) // 4) and r["start"] == len(ids)
        ids += np.frombuffer(r["ids"], "<u4").tolist()
    for i, text in enumerate(texts):
        assert found[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    assert check_packing(packed, 128) <= 1.05 * sum(map(len, found.values())) / 128 + 1


def test_no_pieces_and_wrong_lengths(spark):
    rows = spark.createDataFrame([(5, "x")], "length int, offset string")
    assert pack_pieces(rows.where("length > 5"), 8).columns == ["length", "sequence_id", "offset"]
    assert pack_pieces(rows.where("length > 5"), 8).count() == 0
    assert [tuple(r) for r in pack_pieces(rows, 8).collect()] == [(5, 0, 0)]
    with pytest.raises(Exception, match="lengths must be"):
        pack_pieces(rows, 4).collect()
