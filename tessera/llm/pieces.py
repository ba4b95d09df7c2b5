"""Subword encoding and decoding with SentencePiece models.

A word's lattice has an edge for every substring that is a piece. Unigram models take the path
with the best sum of scores (Viterbi). Byte-pair models apply merges in the order of their scores, which
another path would not reproduce: the best edge that spans just two neighbours joins them, again
and again, in all words of a few megabytes of text at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPACE = "▁"
_LONG_WORD = 100
#: More than there are ids and characters together, and a rank after all others.
_SYMBOLS = 1 << 30
_NEVER = 1 << 30


def _gather(values: np.ndarray, size: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of ``values``, which hold lists of the given sizes one after another, the lists ``code``, and where each begins."""
    n = size[code]
    ends = np.r_[0, np.cumsum(n)]
    return values[np.repeat((np.cumsum(size) - size)[code] - ends[:-1], n) + np.arange(ends[-1])], ends


@dataclass
class Pieces:
    """Id and score of every ordinary piece, the ids of the 256 bytes, and what each id decodes to."""
    ids: dict[str, int]
    scores: dict[str, float]
    bytes: list[int]
    texts: list[bytes]
    merges: bool
    longest: int

    def __post_init__(self) -> None:
        """Arrays for merging: the symbol of each character, the id that a pair of ids joins to, and the rank of ids.

        A character without a piece is a symbol of its own, numbered on from the last id.
        """
        self.chars = len(self.texts) + np.arange(0x110000)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.chars[ord(piece)] = i
        pairs = {self.ids[a] * _SYMBOLS + self.ids[b]: i for piece, i in self.ids.items() for k in range(1, len(piece))
                 if (a := piece[:k]) in self.ids and (b := piece[k:]) in self.ids}
        self.pairs = np.array([*sorted(pairs), np.iinfo(np.int64).max])
        self.joined = np.array([pairs.get(k, -1) for k in self.pairs.tolist()])
        self.ranks = np.full(len(self.texts) + 1, _NEVER)
        self.ranks[list(self.ids.values())] = np.unique([-self.scores[p] for p in self.ids], return_inverse=True)[1]

    def path(self, word: str) -> list[tuple[int, int]]:
        """Start and end of each piece of one word."""
        if self.merges:
            return self._merged(word)
        return self._best([(self.scores[part], i, j) for i in range(len(word))
                           for j in range(i + 1, min(len(word), i + self.longest) + 1) if (part := word[i:j]) in self.scores], len(word))

    def _merged(self, word: str) -> list[tuple[int, int]]:
        """Join the best two neighbours again and again; a heap keeps the pairs, so the time is nearly linear."""
        n, pairs = len(word), []
        end, before = list(range(1, n + 1)), list(range(-1, n))

        def offer(i: int) -> None:
            if i >= 0 and (middle := end[i]) < n and (score := self.scores.get(word[i:end[middle]])) is not None:
                heappush(pairs, (-score, i, middle, end[middle]))

        for i in range(n):
            offer(i)
        while pairs:
            _, i, middle, j = heappop(pairs)
            if end[i] == middle and end[middle] == j:
                end[i], end[middle], before[j] = j, 0, i
                offer(i)
                offer(before[i])
        return [(i, j) for i, j in enumerate(end) if j]

    def _best(self, edges: list[tuple[float, int, int]], n: int) -> list[tuple[int, int]]:
        unknown = min(self.scores.values(), default=0.0) - 10
        best = [(0.0, 0)] + [(-np.inf, 0)] * n
        into: list[list[tuple[float, int]]] = [[(unknown, i - 1)] for i in range(n + 1)]
        for score, i, j in edges:
            into[j].append((score, i))
        for j in range(1, n + 1):
            best[j] = max((best[i][0] + score, i) for score, i in into[j])
        spans = []
        while n:
            spans.append((best[n][1], n))
            n = best[n][1]
        return spans[::-1]

    def _join(self, symbols: np.ndarray, unit: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The id that each symbol at ``at`` and the next one of its unit join to, or -1."""
        after = np.minimum(at + 1, len(symbols) - 1)
        pair = symbols[at] * _SYMBOLS + symbols[after]
        i = np.searchsorted(self.pairs, pair)
        return np.where((self.pairs[i] == pair) & (unit[at] == unit[after]) & (after > at), self.joined[i], -1)

    def symbols(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All symbols of the units in order, and how many each unit has.

        In every round each unit joins its best two neighbours. Long units, and those of unigram
        models, are handled one by one.
        """
        quick = np.array([self.merges and len(u) <= _LONG_WORD for u in units], bool)
        done = [(np.full(len(spans), i), np.array([self.ids.get(units[i][a:b], self.chars[ord(units[i][a])]) for a, b in spans], np.int64))
                for i in np.flatnonzero(~quick).tolist() if (spans := self.path(units[i]))]
        unit = np.repeat(np.arange(len(units)), np.where(quick, np.fromiter(map(len, units), np.int64, len(units)), 0))
        symbols = self.chars[np.frombuffer("".join(u for u, q in zip(units, quick, strict=True) if q).encode("utf-32-le"), np.uint32)]
        joined = self._join(symbols, unit, np.arange(len(symbols)))
        while len(symbols):
            first = np.flatnonzero(np.r_[True, unit[1:] != unit[:-1]])
            best = np.minimum.reduceat(self.ranks[joined] << 32 | np.arange(len(symbols)), first)
            more = best < _NEVER << 32
            at = best[more] & 0xFFFFFFFF
            kept = np.repeat(more, np.diff(np.r_[first, len(symbols)]))
            done.append((unit[~kept], symbols[~kept]))
            symbols[at] = joined[at]
            kept[at + 1] = False
            at = np.cumsum(kept)[at] - 1
            symbols, unit, joined = symbols[kept], unit[kept], joined[kept]
            at = np.r_[at, at[at > 0] - 1]
            joined[at] = self._join(symbols, unit, at)
        if not done:
            return symbols, np.zeros(len(units), np.int64)
        unit, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        return symbols[np.argsort(unit, kind="stable")], np.bincount(unit, minlength=len(units))

    def _byte_ids(self, symbol: int) -> list[int]:
        """The id of a symbol; a character without a piece becomes its UTF-8 bytes."""
        n = len(self.texts)
        return [symbol] if symbol < n else [self.bytes[b] for b in chr(symbol - n).encode()]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of all texts. Each distinct word is encoded once, and numpy puts the results in text order."""
        texts = pc.replace_substring(texts.fill_null(""), SPACE, " ")
        split = pc.split_pattern(texts, " ")
        cuts, coded = np.asarray(split.offsets), split.flatten().dictionary_encode()
        words, code = coded.dictionary.to_pylist(), np.array(coded.indices, np.int64)
        units = [SPACE + w if w else "" for w in words]

        # Between two spaces in a row stands an empty word. It has no ids, and its space belongs to the next word.
        filled, place = np.asarray(pc.binary_length(coded.dictionary))[code] > 0, np.arange(len(code))
        if not filled.all():
            before = np.r_[-1, np.maximum.accumulate(np.where(filled, place, -1))[:-1]]
            spaces = place - np.maximum(before, np.repeat(cuts[:-1], np.diff(cuts)) - 1)
            last = np.zeros(len(code), bool)
            last[cuts[1:][np.asarray(pc.binary_length(texts)) > 0] - 1] = True
            more: dict[str, int] = {}
            for i in np.flatnonzero(filled & (spaces > 1) | last & ~filled).tolist():
                code[i] = more.setdefault(SPACE * int(spaces[i]) + words[code[i]], len(units) + len(more))
            units += more

        symbols, size = self.symbols(units)
        kinds, kind = np.unique(symbols, return_inverse=True)
        spelled = [self._byte_ids(k) for k in kinds.tolist()]
        symbols, at = _gather(np.array([i for ids in spelled for i in ids], np.int32), np.array([len(ids) for ids in spelled], np.int64), kind)
        ids, ends = _gather(symbols, np.diff(at[np.r_[0, np.cumsum(size)]]), code)
        return pa.ListArray.from_arrays(pa.array(ends[cuts], pa.int32()), pa.array(ids))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The texts of lists of ids, without the space that encoding puts first."""
        ends = np.r_[0, np.cumsum(np.asarray(pc.list_value_length(ids).fill_null(0)))]
        parts = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(self.texts, pa.binary()).take(ids.flatten()))
        joined = pc.binary_join(parts, b"")
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array([t.decode("utf-8", "replace") for t in joined.to_pylist()], pa.string())
        return pc.utf8_slice_codeunits(texts, 1)


def load_pieces(path: str, merges: bool = True) -> Pieces:
    """Read a model file that has byte pieces; ``merges`` tells a byte-pair model from a unigram one."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    ids, scores, codes, texts = {}, {}, [0] * 256, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte = int(piece[3:5], 16)
            codes[byte] = i
            texts.append(bytes([byte]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            ids[piece], scores[piece] = i, model.get_score(i)
            texts.append(piece.replace(SPACE, " ").encode())
    # Texts are cut before spaces, so no piece may go on from another character to a space.
    if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in ids):
        raise ValueError("pieces that span words are not supported")
    return Pieces(ids, scores, codes, texts, merges, max(map(len, ids)))


def _runs(sizes: pa.Array, most: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """First row and number of rows of runs whose sizes add up to about ``most``; a larger row is alone."""
    total = np.cumsum(np.asarray(sizes.fill_null(0)), dtype=np.int64)
    first = 0
    while first < len(total):
        done = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, done + most, "right")))
        yield first, last - first
        first = last


def _with_column(docs: DataFrame, source: str, name: str, kind: str, size, make) -> DataFrame:
    """``docs`` with the column ``name``, made by ``make(values)`` for a few megabytes at a time."""
    places = {c: i for i, c in enumerate(docs.columns)}
    kept = [c for c in places if c != name]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n in _runs(size(batch.column(places[source]))):
                rows = batch.slice(first, n)
                yield pa.RecordBatch.from_arrays([*(rows.column(places[c]) for c in kept), make(rows.column(places[source]))],
                                                 [*kept, name])

    return docs.mapInArrow(convert, T.StructType([*(docs.schema[c] for c in kept), T.StructField(name, T.DataType.fromDDL(kind))]))


def encode_pieces(docs: DataFrame, pieces: Pieces, text: str = "text") -> DataFrame:
    """``docs`` with ``pieces``, the ids of the whole text; NULL and empty texts have none.

    Each distinct word of a few megabytes of text is encoded once. A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    return _with_column(docs, text, "pieces", "array<int>", pc.binary_length, lambda texts: shared.value.encode(texts))


def decode_pieces(docs: DataFrame, pieces: Pieces, column: str = "pieces") -> DataFrame:
    """``docs`` with ``decoded``, the text that the ids of ``column`` stand for; NULL has an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    return _with_column(docs, column, "decoded", "string", pc.list_value_length, lambda ids: shared.value.decode(ids))
