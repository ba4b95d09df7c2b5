"""Short fingerprints of documents whose likeness estimates how many word shingles they share.

One-permutation MinHash: every 5-word shingle is hashed once, its high bits choose one of 256
bins and the smallest hash of each bin is kept. An empty bin borrows from bins drawn at random
for it until one is filled, so equal sets borrow alike. Eight low bits of each bin are stored, and
the likeness corrects for bits that agree by chance. All of it runs as column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BINS = 256
SHINGLE = 5
#: Draws for an empty bin before it takes the filled bin with the smallest hash of both numbers.
DRAWS = 12
_LOW = (1 << 56) - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _shingles(words: Column) -> Column:
    """Hashes of all shingles; a shorter text is one shingle, and one without words has none."""
    each = F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE),
                       lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(SHINGLE)]))
    return F.when(F.size(words) >= SHINGLE, each).when(
        F.size(words) > 0, F.array(F.xxhash64(F.array_join(words, " ")))).otherwise(F.expr("cast(array() as array<bigint>)"))


def _smallest(hashes: Column) -> Column:
    """Low bits of the smallest hash of each bin, NULL for an empty one.

    A largest possible hash is added to each bin, so that every bin has a first one in sorted order.
    """
    bounds = F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)),
                         lambda b: F.shiftleft(b.cast("bigint"), 56).bitwiseOR(F.lit(_LOW)))
    firsts = _let(F.sort_array(F.concat(hashes, bounds)), lambda s: F.filter(
        s, lambda x, i: (i == 0) | (F.shiftright(x, 56) != F.shiftright(F.get(s, i - 1), 56))))
    return F.transform(firsts, lambda x: F.when(x.bitwiseAND(F.lit(_LOW)) != _LOW, x.bitwiseAND(F.lit(255))))


def _filled(bins: Column) -> Column:
    """``bins`` with values borrowed for the empty ones."""
    def borrow(filled: Column) -> Column:
        def value(own: Column, i: Column) -> Column:
            drawn = [F.get(bins, F.pmod(F.xxhash64(i, F.lit(r)), F.lit(BINS)).cast("int")) for r in range(DRAWS)]
            nearest = F.array_min(F.transform(filled, lambda x: F.struct(F.xxhash64(i, x["bin"]).alias("h"), x["low"].alias("low"))))
            return F.coalesce(own, *drawn, nearest["low"])
        return F.transform(bins, value)
    numbered = F.transform(bins, lambda low, i: F.struct(i.alias("bin"), low.alias("low")))
    return _let(F.filter(numbered, lambda x: x["low"].isNotNull()), borrow)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: 512 hexadecimal digits, two a bin.

    Words are runs of letters and digits, lower-cased. A text without words, or NULL, has an empty
    fingerprint.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))
    digits = _let(words, lambda w: _let(_shingles(w), lambda h: F.when(F.size(h) > 0, _let(_smallest(h), lambda b: F.array_join(
        F.transform(_filled(b), lambda v: F.lpad(F.hex(v), 2, "0")), "")))))
    return F.coalesce(digits, F.lit(""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the shingles behind two fingerprints, 0 to 1.

    Two empty fingerprints are alike, an empty and another one are not.
    """
    same = _let(F.struct(F.unhex(a).alias("a"), F.unhex(b).alias("b")), lambda x: F.size(F.filter(
        F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substring(x["a"], i, 1) == F.substring(x["b"], i, 1)))) / BINS
    chance = 1 / 256
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(
        F.greatest(F.lit(0.0), (same - chance) / (1 - chance)))
