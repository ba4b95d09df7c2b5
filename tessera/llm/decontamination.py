"""Finding benchmark passages in documents by winnowed fingerprints.

Both sides keep the smallest hash of 5-word runs in every window of six runs. Two texts that
share ten words in a row share such a window, so they share a kept fingerprint: no passage
of ten words can be missed. Fingerprints are joined, and each match is extended word by word
to both sides, which also rules out hash collisions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm import arrays
from tessera.llm.tables import hash_filter, may_hold, saved

WINDOW = 10
GRAM = 5
REACH = WINDOW - GRAM

_SEED = "struct<gram: bigint, at: int, back: array<string>, ahead: array<string>>"
_ARROW_SEED = pa.list_(pa.struct([("gram", pa.int64()), ("at", pa.int32()), ("back", pa.list_(pa.string())),
                                  ("ahead", pa.list_(pa.string()))]))


def _winnowed(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of the smallest run in each window of runs; the last of equal ones."""
    at, grams = arrays.ngrams(rows, hashes, GRAM)
    m = max(0, len(at) - REACH)
    best, pick = grams[:m], np.arange(m)
    for i in range(1, REACH + 1):
        other = grams[i:i + m]
        pick = np.where(other <= best, np.arange(i, i + m), pick)
        best = np.minimum(best, other)
    pick = np.unique(pick[rows[at[:m]] == rows[at[REACH:]]])
    return at[pick], grams[pick]


def _fingerprints(id_type: T.DataType, lengths: list[int], bits: np.ndarray | None):
    """Task function: per text its number of words and its fingerprints with the words around.

    ``lengths`` are the numbers of words, under ten, of texts that count as one window. Without
    ``bits`` the texts are benchmark items: a short one gives one fingerprint of all its words.
    With ``bits``, only fingerprints that the filter may hold are kept.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, seeds = np.zeros(len(batch), np.int64), [[] for _ in range(len(batch))]
            for first, data, offsets in arrays.text_slices(batch.column(1)):
                rows, hashes, starts, ends = arrays.words(data, offsets, arrays.ALPHANUMERIC)
                size = np.bincount(rows, minlength=len(offsets) - 1)
                begin = np.cumsum(size) - size
                counts[first:first + len(size)] = size
                found = [(GRAM, REACH, *_winnowed(rows, hashes))]
                for n in lengths if bits is not None else range(1, WINDOW):
                    at, grams = arrays.ngrams(rows, hashes, n)
                    if bits is None:
                        whole = size[rows[at]] == n
                        at, grams = at[whole], grams[whole]
                    found.append((n, 0, at, arrays.mix(grams + np.uint64(1))))
                for n, reach, at, grams in found:
                    if bits is not None:
                        held = may_hold(bits, grams)
                        at, grams = at[held], grams[held]
                    for p, gram in zip(at.tolist(), grams.view(np.int64).tolist(), strict=True):
                        row = rows[p]
                        low, high = begin[row], begin[row] + size[row]
                        text = [arrays.word_text(data, starts[i], ends[i])
                                for i in range(max(low, p - reach), min(high, p + n + reach))]
                        back = min(reach, p - low)
                        seeds[first + row].append({"gram": gram, "at": p - low, "back": text[:back][::-1],
                                                   "ahead": text[back:]})
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts), pa.array(seeds, _ARROW_SEED)], ["id", "n_words", "seeds"])

    return scan, f"id {id_type.simpleString()}, n_words bigint, seeds array<{_SEED}>"


def _common(a: str, b: str) -> Column:
    """How many leading elements two arrays share."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    differ = F.array_position(same, False)
    return F.when(differ == 0, F.size(same)).otherwise(differ - 1).cast("int")


def covered(spans: Column) -> Column:
    """Number of positions in the union of ``(start, end)`` spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n"))
    return F.aggregate(F.array_sort(spans), start, lambda s, x: F.struct(
        F.greatest(s["end"], x["end"]).alias("end"),
        (s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["end"], x["start"]))).alias("n")))["n"]


def benchmark_hits(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                   text: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_words``, the hit ``spans`` of words and the ``items`` found.

    Words are runs of ASCII letters and digits and non-ASCII characters, A-Z lower-cased. A window is
    ten consecutive words of an item, or all words of a shorter one; ``spans`` (start, end)
    hold every document word inside an occurrence of a window, and ``items`` the ids as
    sorted strings. NULL and empty texts have no words and hit nothing. Rows that share an id
    get the hits of all of them; items without an id mark words but are not listed. Other
    columns are ignored.
    """
    item_rows = items.select(F.col(item_id).alias("id"), F.col(text).alias("text"))
    scan, schema = _fingerprints(item_rows.schema["id"].dataType, [], None)
    wanted = saved(item_rows.mapInArrow(scan, schema), "benchmark-fingerprints")
    lengths = [r[0] for r in wanted.where(F.col("n_words").between(1, WINDOW - 1)).select(
        F.col("n_words").cast("int")).distinct().collect()]
    wanted = wanted.select(F.col("id").alias("item"), F.least("n_words", F.lit(WINDOW)).alias("need"),
                           F.explode("seeds").alias("s")).select(
        "item", "need", F.col("s.gram").alias("gram"), F.col("s.back").alias("item_back"),
        F.col("s.ahead").alias("item_ahead"))
    bits = hash_filter(wanted, "gram")

    doc_rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    scan, schema = _fingerprints(doc_rows.schema["id"].dataType, sorted(lengths), bits)
    scanned = saved(doc_rows.mapInArrow(scan, schema), "document-fingerprints")
    seeds = scanned.select("id", F.explode("seeds").alias("s")).select("id", "s.*")
    hits = seeds.join(wanted, "gram").select(
        "id", "item", "need", "at", _common("back", "item_back").alias("before"),
        _common("ahead", "item_ahead").alias("after")).where(F.col("before") + F.col("after") >= F.col("need"))
    span = F.struct((F.col("at") - F.col("before")).alias("start"), (F.col("at") + F.col("after")).alias("end"))
    by_doc = hits.groupBy("id").agg(F.collect_set(span).alias("spans"),
                                    F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))
    return scanned.select("id", "n_words").join(by_doc, "id", "left").select(
        F.col("id").alias(doc_id), "n_words",
        F.coalesce("spans", F.expr("cast(array() as array<struct<start: int, end: int>>)")).alias("spans"),
        F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"))
