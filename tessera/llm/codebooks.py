"""Compression of vectors to one byte for each part, by the nearest entry of the part's codebook.

Codebooks are refined in rounds: every part goes to its nearest entry, then each entry moves to the
mean of its parts. Most parts keep their entry from one round to the next, and bounds tell
which ones surely do. With each vector a table keeps, for each part, its closest entries in order with a
lower bound on the distance to each, and one more bound for all other entries. Bounds shrink by how far
entries moved. A part whose entry is closer than every bound is done; otherwise its listed
entries are compared in whole numbers, and all entries only if that can't decide. Lists get shorter
when the last round had no need of their ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.tables import saved
from tessera.llm.vectors import is_finite, matrix, whole_numbers

#: Greatest bound that is kept; half-precision numbers end soon after it.
_FAR = 65000.0
#: Share of the parts with a doubtful entry whose new entry must have been on their lists.
_LISTED = 0.95


@dataclass
class Codebooks:
    """Whole-number entries by part, entry and component; how far each moved; and how many each list holds."""
    entries: np.ndarray
    moved: np.ndarray
    listed: int

    def sha256(self) -> str:
        """Digest of all components in order, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _down(distance: np.ndarray) -> np.ndarray:
    """Half-precision lower bounds of distances."""
    found = np.minimum(distance, _FAR).astype(np.float16)
    return np.maximum(np.nextafter(found, np.float16(-1)), np.float16(0))


def _closest(x: np.ndarray, entries: np.ndarray, listed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``listed`` closest entries to each row, their squared distances, and the next one's; ties to lower index."""
    squares = (x * x).sum(1)[:, None] + (entries * entries).sum(1) - 2 * (x @ entries.T)
    size = len(entries)
    ranked = squares.astype(np.int64) * size + np.arange(size)
    if listed < size:
        ranked = np.partition(ranked, listed, axis=1)[:, :listed + 1]
    ranked.sort(axis=1)
    after = ranked[:, listed] // size if listed < size else np.full(len(x), np.iinfo(np.int64).max)
    return ranked[:, :listed] % size, ranked[:, :listed] // size, after


def _update(x: np.ndarray, entries: np.ndarray, moved: np.ndarray, near: np.ndarray, bounds: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lists and bounds of one part of many vectors after the entries moved.

    Returns the lists with the nearest entry first, bounds, the exact squared distance to it, and where on the old
    list it stood: 0 if nothing had to be compared, the length of the list if it wasn't found there.
    """
    listed = near.shape[1]
    bounds = np.c_[bounds[:, :listed] - moved[near], bounds[:, listed] - moved.max()]
    best = ((x - entries[near[:, 0]]) ** 2).sum(1)
    place = np.zeros(len(x), np.int64)
    doubtful = np.flatnonzero(np.sqrt(best) * (1 + 1e-12) >= bounds[:, 1:].min(1))
    if len(doubtful):
        old = near[doubtful]
        exact = ((x[doubtful, None] - entries[old]) ** 2).sum(2).astype(np.int64)
        order = np.argsort(exact * len(entries) + old, axis=1)
        exact = np.take_along_axis(exact, order, 1)
        near[doubtful], best[doubtful] = np.take_along_axis(old, order, 1), exact[:, 0]
        bounds[doubtful, :listed] = np.sqrt(exact)
        place[doubtful] = order[:, 0]
        open_ = doubtful[np.sqrt(best[doubtful]) * (1 + 1e-12) >= bounds[doubtful, listed]]
        if len(open_):
            near[open_], exact, after = _closest(x[open_], entries, listed)
            best[open_], place[open_] = exact[:, 0], listed
            bounds[open_] = np.sqrt(np.c_[exact, after])
    return near, bounds, best, place


def _assign(books: Codebooks, listed: int, start: bool):
    """Task function: the nearest entry to every part, from scratch or from the lists of the last round."""
    parts, _, width = books.entries.shape
    entries = books.entries.astype(float)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            x = matrix(batch.column("vector")).reshape(n, parts, width).astype(float)
            near = np.empty((n, parts, listed), np.uint8)
            bounds = np.empty((n, parts, listed + 1), np.float16)
            places = np.zeros((n, parts), np.uint8)
            error = np.zeros(n, np.int64)
            if not start:
                old_near, old_bounds = (np.frombuffer(b"".join(batch.column(c).to_pylist()), kind).reshape(n, parts, -1)
                                        for c, kind in (("near", np.uint8), ("bounds", np.float16)))
            for p in range(parts):
                if start:
                    found, exact, after = _closest(x[:, p], entries[p], listed)
                    best, limits = exact[:, 0], np.sqrt(np.c_[exact, after])
                else:
                    found, limits, best, places[:, p] = _update(
                        x[:, p], entries[p], books.moved[p], old_near[:, p].astype(np.int64), old_bounds[:, p].astype(float))
                    # What a shorter list leaves out counts among the others.
                    limits = np.c_[limits[:, :listed], limits[:, listed:].min(1)]
                near[:, p], bounds[:, p] = found[:, :listed], _down(limits)
                error += best.astype(np.int64)
            binary = [pa.array([row.tobytes() for row in a], pa.binary()) for a in (near[:, :, 0], near, bounds, places)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("vector"), pa.array(error), *binary],
                                             ["row", "vector", "error", "code", "near", "bounds", "places"])
    return scan


def _sums(parts: int, size: int):
    """Task function: number and component sums of the parts of each entry, and how often each place of a list was needed."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, needed = None, np.zeros(256, np.int64)
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            x = matrix(batch.column("vector")).reshape(n, parts, -1)
            code = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(n, parts)
            needed += np.bincount(np.frombuffer(b"".join(batch.column("places").to_pylist()), np.uint8), minlength=256)
            if totals is None:
                totals = np.zeros((parts, x.shape[2] + 1, size), np.int64)
            for p in range(parts):
                totals[p, 0] += np.bincount(code[:, p], minlength=size)
                for i in range(x.shape[2]):
                    totals[p, i + 1] += np.bincount(code[:, p], x[:, p, i], size).astype(np.int64)
        if totals is not None:
            values = np.concatenate([totals.ravel(), needed])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values)], ["slot", "total"])
    return scan


def _moved(books: Codebooks, state: DataFrame) -> Codebooks:
    """Each entry at the mean of its parts, rounded down; unused entries stay."""
    parts, size, width = books.entries.shape
    rows = state.select("vector", "code", "places").mapInArrow(_sums(parts, size), "slot int, total bigint").groupBy(
        "slot").agg(F.sum("total")).collect()
    totals = np.zeros(parts * (width + 1) * size + 256, np.int64)
    for slot, total in rows:
        totals[slot] = total
    needed = totals[-256:]
    totals = totals[:-256].reshape(parts, width + 1, size)
    count = totals[:, :1]
    entries = np.where(count > 0, totals[:, 1:] // np.maximum(count, 1), books.entries.transpose(0, 2, 1)).transpose(0, 2, 1)
    moved = np.sqrt(((entries - books.entries) ** 2).sum(2)) * (1 + 1e-12)
    doubtful = needed[1:books.listed + 1]
    listed = books.listed
    if doubtful.sum():
        listed = 2 + int(np.searchsorted(np.cumsum(doubtful), _LISTED * doubtful.sum()))
        listed = min(max(listed, size // 16, 1), books.listed)
    return Codebooks(entries, moved, listed)


def compress_vectors(rows: DataFrame, vector_id: str = "vec_id", vector: str = "embedding", parts: int = 16, size: int = 64,
                     rounds: int = 2, scale: int = 256) -> tuple[DataFrame, Codebooks]:
    """``rows`` without their vectors but with ``code`` and ``error``, and the codebooks.

    ``code`` has one byte for each of the ``parts`` equal consecutive parts of a vector, the index of the
    nearest of ``size`` entries (at most 256); ``error`` sums the squared distances. Components are multiplied by
    ``scale`` and rounded down first. Codebooks start as the parts of the vectors with the ``size`` smallest ids (of
    equal ids, the smaller vectors) and are refined in ``rounds`` rounds. Ties go to the lower index.

    Rows whose vector is NULL or empty, or holds NULL, infinite or undefined components, are left out. Repeated rows
    count each. Without any row left the result is empty. Vectors must have one length, a multiple of ``parts``.
    Columns named ``code`` or ``error`` are replaced.
    """
    kept = [c for c in rows.columns if c not in ("code", "error", vector)]
    whole = rows.where(is_finite(vector)).select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), whole_numbers(vector, scale).alias("vector"))
    first = [r["vector"] for r in whole.orderBy(f"row.{vector_id}", "vector").limit(size).select("vector").collect()]
    width = len(first[0]) if first else parts
    if width % parts or any(len(v) != width for v in first):
        raise ValueError(f"vectors must have one length, a multiple of {parts}")
    entries = np.array(first, np.int64).reshape(len(first), parts, width // parts).transpose(1, 0, 2)
    books = Codebooks(entries, np.zeros(entries.shape[:2]), min(len(first), max(1, size // 8)))
    schema = T.StructType([*whole.schema.fields, T.StructField("error", T.LongType()),
                           *(T.StructField(c, T.BinaryType()) for c in ("code", "near", "bounds", "places"))])
    if not first:
        return whole.selectExpr("row.*", "cast(null as binary) as code", "0L as error"), books
    state = saved(whole.mapInArrow(_assign(books, books.listed, True), schema), "vector-codes")
    for _ in range(rounds):
        books = _moved(books, state)
        state = saved(state.mapInArrow(_assign(books, books.listed, False), schema), "vector-codes")
    return state.select("row.*", "code", "error"), books
