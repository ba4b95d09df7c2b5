"""Removing lines that many documents repeat, such as menus, banners and licence notes.

Two Bloom filters of fixed size hold the hashes of lines seen at least once and at least
twice. Only lines that the second one may hold are shuffled, as 16-byte digests, to be
counted exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.tables import may_hold, packed_bits, saved

_SPACE = b" \t\n\x0b\x0c\r"


def line_keys(text: str | None, min_chars: int) -> dict[bytes, list[int]]:
    """Digest of each long enough line, stripped and A-Z lower-cased, with its line numbers."""
    keys: dict[bytes, list[int]] = {}
    for i, line in enumerate((text or "").encode("utf-8", "replace").split(b"\n")):
        key = line.strip(_SPACE).lower()
        if len(key) >= min_chars and len(key.decode()) >= min_chars:
            keys.setdefault(hashlib.blake2b(key, digest_size=16).digest(), []).append(i)
    return keys


def _slots(keys: list[bytes]) -> np.ndarray:
    """Two 64-bit hashes of each digest, one row a digest."""
    return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)


def _seen(min_chars: int, size: int):
    """Task function: the words of 64 bits that the task sets in each of its two filters."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(size // 64, np.uint64), np.zeros(size // 64, np.uint64)
        for batch in batches:
            for text in batch.column(1):
                if keys := line_keys(text.as_py(), min_chars):
                    slots = np.unique(_slots(list(keys)) & np.uint64(size - 1))
                    word, bit = slots >> np.uint64(6), np.uint64(1) << (slots & np.uint64(63))
                    np.bitwise_or.at(twice, word, once[word] & bit)
                    np.bitwise_or.at(once, word, bit)
        word = np.flatnonzero(once)
        for part in np.array_split(word, len(word) // 100_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(once[part].view(np.int64)),
                                              pa.array(twice[part].view(np.int64))], ["word", "once", "twice"])
    return scan


def _suspects(min_chars: int, bits: np.ndarray, schema: T.StructType):
    """Task function: ``(id, version, line, at)`` of lines that were probably seen twice."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, digests, places = [], [], []
            for row, text in enumerate(batch.column(1)):
                if keys := line_keys(text.as_py(), min_chars):
                    held = may_hold(bits, _slots(list(keys))).all(axis=1)
                    for (digest, at), ok in zip(keys.items(), held, strict=True):
                        if ok:
                            rows.append(row)
                            digests.append(digest)
                            places.append(at)
            take = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(take), batch.column(2).take(take), pa.array(digests, pa.binary()),
                 pa.array(places, pa.list_(pa.int32()))], schema.names)
    return scan


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_docs: int = 3,
                           min_chars: int = 20, filter_bits: int = 1 << 26) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, plus ``n_lines`` and ``n_dropped``.

    Lines count as equal when they match after stripping ASCII white space and lower-casing
    A-Z. A line of at least ``min_chars`` characters found in at least ``min_docs`` documents stays
    only in the document with the largest id. ``n_lines`` counts the lines before.

    NULL and empty texts are one empty line and come back empty. Rows without an id keep
    all lines and do not count as documents. Rows that share an id are one document; each keeps
    or loses its own lines. ``filter_bits`` (a power of two) sets the size of the filters;
    small ones let more lines reach the exact count and never change the result. Columns
    named ``n_lines`` or ``n_dropped`` are replaced.
    """
    version = F.xxhash64(text)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), version.alias("version"))
    seen = rows.where("id is not null").mapInArrow(_seen(min_chars, filter_bits), "word bigint, once bigint, twice bigint")
    merged = F.aggregate(
        F.collect_list(F.struct("once", "twice")),
        F.struct(F.lit(0).cast("bigint").alias("once"), F.lit(0).cast("bigint").alias("twice")),
        lambda a, b: F.struct(
            a["once"].bitwiseOR(b["once"]).alias("once"),
            a["twice"].bitwiseOR(b["twice"]).bitwiseOR(a["once"].bitwiseAND(b["once"])).alias("twice")))
    twice = seen.groupBy("word").agg(merged["twice"].alias("twice")).where("twice != 0")
    bits = packed_bits(twice, "word", "twice", filter_bits)

    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("version", T.LongType()),
                           T.StructField("line", T.BinaryType()), T.StructField("at", T.ArrayType(T.IntegerType()))])
    suspects = saved(rows.where("id is not null").mapInArrow(_suspects(min_chars, bits, schema), schema), "repeated-lines")
    repeated = suspects.groupBy("line").agg(F.count_distinct("id").alias("n"), F.max("id").alias("keeper"))
    dropped = suspects.join(repeated.where(F.col("n") >= min_docs), "line").where("id != keeper").groupBy(
        F.col("id").alias("_id"), F.col("version").alias("_version")).agg(
        F.array_distinct(F.flatten(F.collect_list("at"))).alias("_dropped"))

    joined = docs.join(dropped, (F.col(doc_id) == F.col("_id")) & (version == F.col("_version")), "left")
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    kept = F.filter(lines, lambda _, i: ~F.coalesce(F.array_contains("_dropped", i), F.lit(False)))
    return joined.withColumns({
        text: F.array_join(kept, "\n"), "n_lines": F.size(lines).cast("bigint"),
        "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("bigint")}).drop("_id", "_version", "_dropped")
