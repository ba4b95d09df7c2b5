"""Long passages that occur more than once, by a sparse suffix array.

Only suffixes at minimisers are kept: positions whose 8-word hash is the smallest of 26 in a row.
Equal passages select equal positions. Suffixes are sorted by their first 25 words, and one that
agrees there with a neighbour is a seed. Around the seeds, all windows of 50 words are compared
exactly, which extends matches to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm import arrays
from tessera.llm.tables import hash_filter, may_hold, saved

PASSAGE = 50
HEAD = 25
GRAM = 8
#: A passage has this many places where a head can start, and one of them is kept.
SPREAD = PASSAGE - HEAD + 1


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(head, id, at)`` of every kept suffix: the hash of its first words, and where it starts."""
    for batch in batches:
        for first, data, offsets in arrays.text_slices(batch.column(1)):
            rows, hashes, _, _ = arrays.words(data, offsets, arrays.UNSPACED)
            at, grams = arrays.ngrams(rows, hashes, GRAM)
            m = max(0, len(at) - SPREAD + 1)
            best, pick = grams[:m], np.arange(m)
            for i in range(1, SPREAD):
                other = grams[i:i + m]
                pick = np.where(other < best, np.arange(i, i + m), pick)
                best = np.minimum(best, other)
            kept = np.zeros(len(hashes), bool)
            kept[at[np.unique(pick[rows[at[:m]] == rows[at[SPREAD - 1:]]])]] = True
            at, heads = arrays.ngrams(rows, hashes, HEAD)
            heads, at = heads[kept[at]], at[kept[at]]
            begin = np.searchsorted(rows, np.arange(len(offsets) - 1))
            yield pa.RecordBatch.from_arrays(
                [arrays.signed(heads), batch.column(0).take(pa.array(first + rows[at])),
                 pa.array((at - begin[rows[at]]).astype(np.int32))], ["head", "id", "at"])


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted suffixes, those with the head of a neighbour, and the first and last of the task.

    The neighbours of those two may be in other tasks; the windows decide about them.
    """
    held = None
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches(([held] if held is not None else []) + [batch]).combine_chunks()
        head = np.asarray(table["head"])
        same = head[1:] == head[:-1]
        # The row held back comes first; whether it matched the row before is in ``matched``.
        kept = np.r_[True if held is None else matched, same] | np.r_[same, False]
        matched = bool(kept[-1])
        held = table.slice(len(head) - 1).to_batches()[0]
        yield from table.slice(0, len(head) - 1).filter(pa.array(kept[:-1])).select(["id", "at"]).to_batches()
    if held is not None:
        yield held.select(["id", "at"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(id, passage, at)`` of the 50-word windows that hold the head of a seed."""
    for batch in batches:
        seeds = batch.column(2)
        for first, data, offsets in arrays.text_slices(batch.column(1)):
            n = len(offsets) - 1
            rows, hashes, _, _ = arrays.words(data, offsets, arrays.UNSPACED)
            begin = np.searchsorted(rows, np.arange(n))
            wanted = np.zeros(len(hashes) + 1, np.int64)
            for row in range(n):
                at = begin[row] + np.asarray(seeds[first + row].values)
                np.add.at(wanted, np.maximum(begin[row], at - SPREAD + 1), 1)
                np.add.at(wanted, at + 1, -1)
            at, passages = arrays.ngrams(rows, hashes, PASSAGE)
            chosen = np.cumsum(wanted)[at] > 0
            at, passages = at[chosen], passages[chosen]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(first + rows[at])), arrays.signed(passages),
                 pa.array((at - begin[rows[at]]).astype(np.int32))], ["id", "passage", "at"])


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of 50 words or more that occur again: ``(doc_id, start_word, n_words, source_id)``.

    Words stand between ASCII white space, A-Z lower-cased. ``source_id`` is the smallest id of a document
    with the passage, which has a span of its own; a copy is a span with another ``source_id``, or a
    further span of the source itself. NULL, empty and shorter texts have no spans, and rows without an id
    are left out. Rows that repeat an id count as one document. Other columns are ignored.
    """
    rows = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    suffixes = rows.mapInArrow(_suffixes, f"head bigint, id {kind}, at int")
    order = ["head", "id", "at"]
    seeds = suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_seeds, f"id {kind}, at int")
    seeds = saved(seeds.groupBy(F.col("id").alias("seeded")).agg(F.collect_set("at").alias("seeds")), "seeds")
    wanted = hash_filter(seeds, F.xxhash64("seeded"))

    def seeded_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = may_hold(wanted, np.asarray(batch.column(2)).view(np.uint64))
            yield batch.select(["id", "text"]).filter(pa.array(held))

    texts = rows.withColumn("h", F.xxhash64("id")).mapInArrow(seeded_texts, f"id {kind}, text string")
    windows = texts.join(seeds, F.col("id") == F.col("seeded")).select("id", "text", "seeds").mapInArrow(
        _windows, f"id {kind}, passage bigint, at int")
    repeated = windows.groupBy("passage").agg(
        F.min("id").alias("source"), F.max("id").alias("last"), F.min("at").alias("low"), F.max("at").alias("high")).where(
        "source != last or low != high").select("passage", "source")
    found = windows.join(repeated, "passage").select("id", "source", "at")
    run = F.col("at") - F.dense_rank().over(Window.partitionBy("id", "source").orderBy("at"))
    return found.withColumn("run", run).groupBy("id", "source", "run").agg(
        F.min("at").alias("start_word"), (F.max("at") - F.min("at") + PASSAGE).alias("n_words")).select(
        F.col("id").alias(doc_id), "start_word", "n_words", F.col("source").alias("source_id"))
