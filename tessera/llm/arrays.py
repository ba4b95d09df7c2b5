"""Words and word n-grams of many texts at once, as numpy arrays over Arrow buffers.

Texts arrive in tasks as Arrow string columns. Their UTF-8 bytes are split into words and
hashed with array operations, so no Python object is made per word. All bytes of non-ASCII
characters are above 127, so classes of ASCII characters can be told byte by byte.
Hashes are 64 bits wide, letters A-Z counting as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is True outside the given inclusive byte ranges."""
    table = np.ones(256, bool)
    for low, high in ranges:
        table[low:high + 1] = False
    return table


#: Bytes of words that ASCII white space separates.
UNSPACED = byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words made of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finalizer of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_codes = mix(np.arange(1, 257, dtype=np.uint64))
_codes[65:91] = _codes[97:123]


def _scale(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the hash base up to n, and their inverses modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        for name, factor in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, factor, np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps)
    return _powers, _inverses


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``size`` bytes.

    Yields the first row, the bytes of the run and the offsets of its rows in them. NULL
    counts as empty text.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, word_byte: np.ndarray, kinds: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Row, hash, first byte and end of each word, in text order.

    ``kinds``, a 256-entry table of small numbers, also cuts words between bytes of kind 1 and kind 2.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none.astype(np.uint64), none, none
    inside = word_byte[data]
    filled = offsets[:-1] < offsets[1:]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    if kinds is not None:
        kind = kinds[data]
        cut = kind[1:] * kind[:-1] == 2
        opens[1:] |= cut
        closes[:-1] |= cut
    firsts, lasts = offsets[:-1][filled], offsets[1:][filled] - 1
    opens[firsts], closes[lasts] = inside[firsts], inside[lasts]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):  # the sums of a long text are made for about SLICE_BYTES of it at once
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SLICE_BYTES, "right")))
        part = data[starts[i]:ends[j - 1]]
        powers, inverses = _scale(1 << len(part).bit_length())
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_codes[part] * powers[:len(part)], out=total[1:])
        first, end = starts[i:j] - starts[i], ends[i:j] - starts[i]
        hashes[i:j] = mix((total[end] - total[first]) * inverses[first])
        i = j
    return np.searchsorted(offsets, starts, "right") - 1, hashes, starts, ends


def ngrams(rows: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Position of the first word and hash of every run of ``n`` words of one text."""
    m = max(0, len(hashes) - n + 1)
    grams = np.full(m, n, np.uint64)
    for i in range(n):
        grams = grams * np.uint64(_BASE) + hashes[i:i + m]
    at = np.flatnonzero(rows[:m] == rows[n - 1:n - 1 + m])
    return at, mix(grams[at])


def word_text(data: np.ndarray, start: int, end: int) -> str:
    """One word, A-Z lower-cased."""
    return data[start:end].tobytes().lower().decode("utf-8", "replace")


def signed(h: np.ndarray) -> pa.Array:
    """Hashes as an Arrow column of 64-bit integers."""
    return pa.array(h.view(np.int64))
