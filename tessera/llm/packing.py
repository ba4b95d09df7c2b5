"""Packing of tokenized texts into sequences of one length, with little room left over.

Only the lengths of the pieces matter for packing, and there are no more lengths than tokens in a
sequence. So the packing is planned on the number of pieces of each length, which is a short list
however large the corpus is: each sequence is filled greedily, longest piece first, and then its
smallest piece gives way to two unpacked ones if they fill the sequence better. The plan says which
pieces of each length, counted through all partitions, go where; every task places its own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tessera.llm import arrays
from tessera.llm.tables import saved

#: Distinct words whose ids a task remembers.
_KNOWN_WORDS = 1 << 19
#: Words that are encoded as one text.
_TOGETHER = 64
#: ASCII letters and digits are of kind 1, and punctuation that tokenizers always cut from them of kind 2.
_KINDS = np.zeros(256, np.uint8)
_KINDS[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"]] = 1
_KINDS[[*b"!\"#$%&()*+,-./:;=?@[]^{}~"]] = 2


class _WordIds:
    """Ids of words, each encoded once: all ids one after another, and where those of a word begin."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.clear()

    def clear(self) -> None:
        """Forget all words."""
        self.hashes, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<u4")

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after another, and how many each has.

        Words of letters only are encoded many at a time, as each has just one token that ends a word. Where that
        doesn't hold, and for all other words, each is encoded alone.
        """
        plain = np.array([w.isalpha() for w in words], bool)
        order = np.r_[np.flatnonzero(plain), np.flatnonzero(~plain)]
        letters = [words[i] for i in order[:plain.sum()]]
        groups = [letters[i:i + _TOGETHER] for i in range(0, len(letters), _TOGETHER)]
        ids, sizes = [np.zeros(0, "<u4")], [np.zeros(0, np.int64)]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False), strict=True):
            together = np.array(found.ids, "<u4")
            ends = np.flatnonzero(self.ends[together]) + 1
            if len(ends) == len(group):
                ids.append(together)
                sizes.append(np.diff(ends, prepend=0))
            else:
                self._alone(group, ids, sizes)
        self._alone([words[i] for i in order[len(letters):]], ids, sizes)
        back = np.argsort(order)
        sizes = np.concatenate(sizes)
        return _lists(np.concatenate(ids), (np.cumsum(sizes) - sizes)[back], sizes[back]), sizes[back]

    def _alone(self, words: list[str], ids: list[np.ndarray], sizes: list[np.ndarray]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        ids.append(np.array([i for f in found for i in f], "<u4"))
        sizes.append(np.array([len(f) for f in found], np.int64))

    def places(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place of every word in ``starts`` and ``sizes``; new words are encoded first."""
        if len(self.hashes) > _KNOWN_WORDS:
            self.clear()
        distinct, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        new = first[~np.isin(distinct, self.hashes, assume_unique=True)]
        if len(new):
            text = data.tobytes()
            ids, sizes = self.encode([text[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)])
            merged = np.concatenate([self.hashes, hashes[new]])
            order = np.argsort(merged, kind="stable")
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])[order]
            self.sizes = np.concatenate([self.sizes, sizes])[order]
            self.hashes, self.ids = merged[order], np.concatenate([self.ids, ids])
        return np.searchsorted(self.hashes, distinct)[back]


def _lists(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``ids`` with the given starts and sizes, one after another."""
    stops = np.cumsum(sizes)
    return ids[np.repeat(starts - stops + sizes, sizes) + np.arange(stops[-1] if len(stops) else 0)]


def _tokens(known: _WordIds, data: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a run of texts, each closed by ``end``, and where each text begins and ends."""
    rows, hashes, starts, ends = arrays.words(data, offsets, arrays.UNSPACED, _KINDS)
    at = known.places(data, hashes, starts, ends)
    sizes = known.sizes[at]
    ids = _lists(known.ids, known.starts[at], sizes)
    texts = len(offsets) - 1
    bounds = np.r_[0, np.cumsum(sizes)][np.searchsorted(rows, np.arange(1, texts + 1))]
    return np.insert(ids, bounds, end), np.r_[0, bounds + np.arange(1, texts + 1)]


def _cut(shared, size: int, end: int):
    """Task function: texts as pieces of at most ``size`` tokens."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs a task on each core already, and every thread of the tokenizer would hold memory of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        known = _WordIds(shared.value)
        for batch in batches:
            for first, data, offsets in arrays.text_slices(batch.column(1)):
                ids, bounds = _tokens(known, data, offsets, end)
                pieces = -(-np.diff(bounds) // size)
                row = np.repeat(np.arange(len(pieces)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = bounds[row] + piece * size
                length = np.minimum(size, bounds[row + 1] - start)
                buffers = [None, pa.py_buffer(np.r_[start, len(ids)] * 4), pa.py_buffer(ids)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(pieces)).take(pa.array(row)), pa.array(piece.astype(np.int32)),
                     pa.array(piece * size), pa.array(length),
                     pa.Array.from_buffers(pa.large_binary(), len(row), buffers).cast(pa.binary())],
                    ["id", "piece", "start", "length", "ids"])
    return scan


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int = 2048, end: int = 0, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Every text as token ids closed by ``end``, cut into pieces of ``size`` tokens only where it is longer.

    Returns the id column, ``piece`` (from 0), ``start`` (tokens of the text before it), ``length`` and
    ``ids`` (little-endian unsigned 32-bit). NULL counts as empty text, which is ``end`` alone. Repeated
    rows are all cut, other columns are ignored. ``tokenizer_path`` is a file of the ``tokenizers`` library that the
    driver can read. The tokenizer must drop white space, ignore case and cut words from punctuation, as each word is
    encoded once.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    check = Tokenizer.from_str(definition)
    whole, words = ([i for t in texts for i in check.encode(t, add_special_tokens=False).ids]
                    for texts in (["An  EXAMPLE,\n\tin é\r\n(2)lines "], ["an", "example", ",", "in", "é", "(", "2", ")", "lines"]))
    if whole != words:
        raise ValueError("the tokenizer must drop white space, ignore case and cut words from punctuation")
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, piece int, start bigint, length bigint, ids binary"
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    return rows.mapInArrow(_cut(shared, size, end), schema).withColumnRenamed("id", doc_id)


def plan_sequences(counts: np.ndarray) -> np.ndarray:
    """Plan sequences for ``counts[n]`` pieces of each length n, up to the length of a sequence.

    Each returned row says where a run of pieces of one length goes: the length, the first piece
    of the run, how many of them each sequence takes, the first sequence, and their offset there.
    Sequences with equal contents are planned together, so the plan has a few thousand rows at most.
    """
    size = len(counts) - 1
    lengths = np.arange(size + 1)
    left = counts.astype(np.int64)
    left[0] = 0
    placed = np.zeros_like(left)
    runs, sequence = [], 0

    def below() -> np.ndarray:
        """For each limit, the greatest length up to it that still has pieces."""
        return np.maximum.accumulate(np.where(left > 0, lengths, 0))

    fits = below()
    while fits[size]:
        taken: dict[int, int] = {}
        gap, limit = size, size
        while n := int(fits[min(gap, limit)]):
            taken[n] = min(gap // n, int(left[n]))
            gap -= n * taken[n]
            limit = n - 1
        if sum(taken.values()) > 1 and gap:
            for n, times in taken.items():
                left[n] -= times
            fits = below()
            smallest = min(taken)
            room = gap + smallest
            first = np.flatnonzero(left[:room])
            second = fits[np.minimum(first, room - first)]
            alone = (second == first) & (left[first] < 2)
            second[alone] = fits[first[alone] - 1]
            both = np.where(second > 0, first + second, 0)
            for n, times in taken.items():
                left[n] += times
            if len(both) and both.max() > smallest:
                best = int(both.argmax())
                taken[smallest] -= 1
                for n in (int(first[best]), int(second[best])):
                    taken[n] = taken.get(n, 0) + 1
        taken = {n: times for n, times in taken.items() if times}
        repeats = min(int(left[n]) // times for n, times in taken.items())
        offset = 0
        for n, times in taken.items():
            runs.append((n, placed[n], times, sequence, offset))
            placed[n] += times * repeats
            left[n] -= times * repeats
            offset += n * times
        sequence += repeats
        fits = below()
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def _number(size: int):
    """Task function: number the rows of each length within a partition."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size + 1, np.int64)
        part = TaskContext.get().partitionId()
        for batch in batches:
            n = batch.column(1).fill_null(0).to_numpy()
            if len(n) and not 1 <= n.min() <= n.max() <= size:
                raise ValueError(f"lengths must be from 1 to {size}")
            order = np.argsort(n, kind="stable")
            counts = np.bincount(n, minlength=size + 1)
            place = np.empty(len(n), np.int64)
            place[order] = np.arange(len(n)) - (np.cumsum(counts) - counts)[n[order]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(n), part, np.int32)), pa.array(seen[n] + place)],
                                             ["row", "length", "part", "nth"])
            seen += counts
    return scan


def pack_pieces(pieces: DataFrame, size: int = 2048, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each goes in sequences of at most ``size`` tokens.

    Pieces of a sequence follow each other without gaps, from offset 0. No piece is cut or left out, repeated rows are
    packed each, and an empty table stays empty. Columns named ``sequence_id`` or ``offset`` are replaced. Lengths must
    be from 1 to ``size``.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = pieces.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(length).cast("bigint").alias("length"))
    schema = T.StructType([*rows.schema.fields, T.StructField("part", T.IntegerType()), T.StructField("nth", T.LongType())])
    numbered = saved(rows.mapInArrow(_number(size), schema), "pieces-to-pack")

    # How many pieces of each length earlier partitions hold: a few rows for each partition.
    counts = numbered.groupBy("length", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    totals = np.zeros(size + 1, np.int64)
    for n, total in counts.groupBy("length").agg(F.sum("n")).collect():
        totals[n] = total
    plan = pieces.sparkSession.sparkContext.broadcast(plan_sequences(totals))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(lengths: pd.Series, nth: pd.Series) -> pd.DataFrame:
        length, first, times, sequence, offset = plan.value.T
        n, rank = lengths.to_numpy(), nth.to_numpy()
        run = np.searchsorted(length << 48 | first, n << 48 | rank, "right") - 1
        rank = rank - first[run]
        return pd.DataFrame({"sequence_id": sequence[run] + rank // times[run], "offset": offset[run] + rank % times[run] * n})

    placed = numbered.join(before, ["length", "part"]).withColumn("place", place("length", F.col("nth") + F.col("before")))
    return placed.select("row.*", "place.*")
