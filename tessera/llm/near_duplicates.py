"""Groups of documents whose word shingles overlap, found by parity sketches.

A sketch deals a document's shingles to chunks and keeps the XOR of the hashes in each. A shingle
that only one of two documents has changes one chunk, so no more chunks differ than shingles do.
Sizes are cut into bands, and each band has enough chunks that any two documents similar enough
share one that is not empty. More exactly, a similar document shares all filled chunks but as many as
shingles may differ, so documents that share fewer with all others together are ruled out. The rest
that share chunks, directly or through others, are candidates. They are compared in blocks, first by
the Hamming distance of one-bit sketches, a lower bound of the number of differing shingles, then exactly.

Copies with equal sets take part once. Within a group only links that join two parts are emitted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import arrays
from tessera.llm.components import connected_components
from tessera.llm.tables import hash_filter, may_hold, saved

BLOCK = 1024
#: Chunks of a sketch for each shingle that may differ.
SPARE = 1.08
_BITS = 2048


def _bands(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """First size of each band, and how many shingles may differ between two similar documents in it."""
    firsts = [1]
    while firsts[-1] < 1 << 40:
        firsts.append(max(firsts[-1] + 1, firsts[-1] * 3 // 2))
    firsts = np.array(firsts)
    return firsts[:-1], (100 - percent) * 2 * (firsts[1:] - 1) // (100 + percent)


def _sets(data: np.ndarray, offsets: np.ndarray, shingle: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    rows, hashes, _, _ = arrays.words(data, offsets, arrays.UNSPACED)
    size = np.bincount(rows, minlength=len(offsets) - 1)
    at, grams = arrays.ngrams(rows, hashes, shingle)
    cuts = np.searchsorted(rows[at], np.arange(len(offsets)))
    begin = np.cumsum(size) - size
    return [np.unique(grams[cuts[i]:cuts[i + 1]]) if n >= shingle else
            arrays.ngrams(rows[b:b + n], hashes[b:b + n], int(n))[1] if n else grams[:0]
            for i, (n, b) in enumerate(zip(size, begin, strict=True))]


def _chunks(items: np.ndarray, band: int, differing: int, percent: int) -> tuple[np.ndarray, int]:
    """Keys of the chunks that are not empty, or of all where those are too few; how many a similar text shares.

    ``differing`` is the bound of the band. A small set differs from its similar ones by less, so its own size
    bounds it further. Else many small sets would need their empty chunks, which all of them share.
    """
    n = int(differing * SPARE) + 4
    differing = min(differing, (100 - percent) * len(items) // percent)
    place = (arrays.mix(items + np.uint64(band)) % np.uint64(n)).astype(np.int64)
    order = np.argsort(place)
    filled, starts = np.unique(place[order], return_index=True)
    keys = np.zeros(n, np.uint64)
    keys[filled] = np.bitwise_xor.reduceat(items[order], starts)
    keys = arrays.mix(arrays.mix(keys + np.uint64(band)) + np.arange(n, dtype=np.uint64))
    return (keys[filled], len(filled) - differing) if len(filled) > differing else (keys, 1)


def _sketches(shingle: int, percent: int):
    """Task function: per text its number of shingles, a hash of the set, and the keys of its bands."""
    firsts, differing = _bands(percent)
    band_type = pa.list_(pa.struct([("place", pa.int64()), ("need", pa.int32()), ("keys", pa.list_(pa.int64()))]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in arrays.text_slices(batch.column(1)):
                sizes, codes, bands = [], [], []
                for items in _sets(data, offsets, shingle):
                    code = arrays.mix(np.bitwise_xor.reduce(items, keepdims=True) + arrays.mix(items).sum(keepdims=True))
                    own = int(np.searchsorted(firsts, len(items), "right")) - 1
                    used = [] if not len(items) else [own] + [own + 1] * int(100 * len(items) >= percent * firsts[own + 1])
                    sizes.append(len(items))
                    codes.append(int(code.view(np.int64)[0]))
                    bands.append([{"place": int(arrays.mix(code + np.uint64(b)).view(np.int64)[0]), "need": need,
                                   "keys": keys.view(np.int64)}
                                  for b in used for keys, need in [_chunks(items, b, int(differing[b]), percent)]])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sizes)), pa.array(sizes, pa.int64()), pa.array(codes, pa.int64()),
                     pa.array(bands, band_type)], ["id", "n_shingles", "code", "bands"])
    return scan


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(key, place)`` rows; copies within a task count once."""
    seen: set[int] = set()
    for batch in batches:
        new = []
        for row, place in enumerate(batch.column(0).to_pylist()):
            if place not in seen:
                seen.add(place)
                new.append(row)
        kept = batch.take(pa.array(new, pa.int64()))
        lists = kept.column(1)
        yield pa.RecordBatch.from_arrays([lists.flatten(), kept.column(0).take(pc.list_parent_indices(lists))], ["key", "place"])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted ``(key, place)`` rows, the distinct ones whose key the row before or after has as well.

    The first and last row of a task stay in any case, since their neighbours may be in other tasks.
    """
    last_key = last_place = np.zeros(0, np.int64)
    matched = True
    for batch in batches:
        key, place = np.r_[last_key, np.asarray(batch.column(0))], np.r_[last_place, np.asarray(batch.column(1))]
        if not len(key):
            continue
        new = np.r_[True, (key[1:] != key[:-1]) | (place[1:] != place[:-1])]
        key, place = key[new], place[new]
        same = key[1:] == key[:-1]
        kept = np.r_[matched, same] | np.r_[same, False]
        matched, last_key, last_place = bool(kept[-1]), key[-1:], place[-1:]
        yield pa.RecordBatch.from_arrays([pa.array(key[:-1][kept[:-1]]), pa.array(place[:-1][kept[:-1]])], ["key", "place"])
    yield pa.RecordBatch.from_arrays([pa.array(last_key), pa.array(last_place)], ["key", "place"])


def _shared(keys: DataFrame, needs: DataFrame) -> DataFrame:
    """``(key, place, head)`` rows of keys that several places share, ``head`` being the smallest of them.

    A place that shares fewer keys than it needs has no similar one and is left out.
    """
    rows = saved(keys.repartitionByRange("key", "place").sortWithinPartitions("key", "place").mapInArrow(
        _repeated, "key bigint, place bigint"), "shared-keys")
    enough = rows.groupBy("place").agg(F.count("*").alias("n")).join(needs, "place").where("n >= need").select("place")
    rows = saved(rows.join(enough, "place"), "shared-keys")
    heads = rows.groupBy("key").agg(F.min("place").alias("head"), F.max("place").alias("last")).where("head != last")
    return rows.join(heads.select("key", "head"), "key")


def _compare(percent: int):
    """Group function: links between similar documents of one block, or of two, that join separate parts."""
    def compare(table: pa.Table) -> pa.Table:
        ids, side = np.asarray(table["id"]), np.asarray(table["side"])
        sets = [np.asarray(x.values) for x in table["items"]]
        sizes = np.array([len(x) for x in sets])
        bits = np.stack([np.packbits(np.bincount(x & (_BITS - 1), minlength=_BITS).astype(np.uint8) & 1).view(np.uint64) for x in sets])
        parent = np.arange(len(ids))

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        two, links = side.min() != side.max(), []
        for i in range(len(ids) - 1):
            distance = np.bitwise_count(bits[i] ^ bits[i + 1:]).sum(axis=1)
            near = distance * (100 + percent) <= (100 - percent) * (sizes[i] + sizes[i + 1:])
            if two:
                near &= side[i + 1:] != side[i]
            for j in (np.flatnonzero(near) + i + 1).tolist():
                if (a := root(i)) != (b := root(j)):
                    common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                        parent[a] = b
                        links.append((ids[i], ids[j]))
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})
    return compare


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 5,
                          percent: int = 80) -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles`` and ``component_id``, the smallest id it is linked with.

    Words stand between ASCII white space, A-Z lower-cased. Two documents are linked when their sets of
    ``shingle``-word shingles have a Jaccard similarity of at least ``percent`` (80 to 99) hundredths, and a
    component holds all documents that links connect. A text of fewer words is one shingle. NULL and empty
    texts have none and are alone. Ids are integers; rows without one are left out. Other columns are ignored.
    """
    rows = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
    sets = saved(rows.mapInArrow(_sketches(shingle, percent), "id bigint, n_shingles bigint, code bigint, "
                                 "bands array<struct<place: bigint, need: int, keys: array<bigint>>>"), "sketches")
    classes = saved(sets.where("n_shingles > 0").groupBy("code").agg(F.min("id").alias("first")), "copies")

    banded = sets.select(F.explode("bands").alias("b"), "code")
    keys = banded.select("b.place", "b.keys").mapInArrow(_keys, "key bigint, place bigint")
    needs = banded.groupBy("b.place").agg(F.min("b.need").alias("need"))
    clusters = connected_components(_shared(keys, needs).select(F.col("place").alias("a"), F.col("head").alias("b")))

    members = banded.select("b.place", "code").distinct().join(clusters, F.col("place") == F.col("node")).join(
        classes, "code").select(F.col("first").alias("id"), F.col("component").alias("cluster"))
    members = saved(members, "candidates")
    wanted = hash_filter(members, F.xxhash64("id"))

    def candidate_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(wanted, np.asarray(batch.column(2)).view(np.uint64))))
            for first, data, offsets in arrays.text_slices(batch.column(1)):
                items = [x.view(np.int64) for x in _sets(data, offsets, shingle)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(items)), pa.array(items, pa.list_(pa.int64()))],
                                                 ["id", "items"])

    found = rows.withColumn("h", F.xxhash64("id")).mapInArrow(candidate_sets, "id bigint, items array<bigint>")
    blocks = members.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    side = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = found.join(members, "id").join(blocks, "cluster").withColumn("side", side).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    links = dealt.select("cluster", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"), "side", "id",
                         "items").groupBy("cluster", "low", "high").applyInArrow(_compare(percent), "a bigint, b bigint")
    groups = connected_components(links)
    named = classes.join(groups, F.col("first") == F.col("node"), "left").select(
        "code", F.coalesce("component", "first").alias("component"))
    return sets.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("code")).alias("code")).join(
        named, "code", "left").select(F.col("id").alias(doc_id), "n_shingles", F.coalesce("component", "id").alias("component_id"))
