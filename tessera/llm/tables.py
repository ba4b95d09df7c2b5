"""Intermediate tables in the shared folder, and fixed-size bit filters gathered from a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import discard, saved

__all__ = ["discard", "hash_filter", "may_hold", "packed_bits", "saved"]


def packed_bits(rows: DataFrame, word: str, bits: str, size: int) -> np.ndarray:
    """Collect ``(word, bits)`` rows, at most ``size / 64`` of them, as one array of 64-bit words."""
    found = rows.select(F.col(word).cast("int"), F.col(bits).cast("bigint")).toArrow()
    out = np.zeros(size // 64, np.uint64)
    out[found.column(0).to_numpy()] = found.column(1).to_numpy().view(np.uint64)
    return out


def hash_filter(rows: DataFrame, hash_col: str | Column, size: int = 1 << 24) -> np.ndarray:
    """A filter of ``size`` bits (a power of two) that holds every 64-bit hash of ``rows``.

    The bits are combined before the shuffle, and the driver receives ``size / 8`` bytes at
    most, however many rows there are. A full filter lets more through, never less.
    """
    h = F.col(hash_col) if isinstance(hash_col, str) else hash_col
    slot = rows.select(h.bitwiseAND(size - 1).alias("_slot"))
    bit = F.expr("shiftleft(1L, cast(_slot & 63 as int))")
    return packed_bits(slot.groupBy(F.shiftright("_slot", 6).alias("_word")).agg(F.bit_or(bit).alias("_bits")),
                       "_word", "_bits", size)


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``hashes`` the filter may hold."""
    slot = hashes & np.uint64(64 * len(bits) - 1)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)

