"""A probabilistic suffix tree over words: a language model with contexts of varying length.

A context is kept when the words after it follow another distribution than after its own
longest kept suffix, by a likelihood-ratio test against the cost of its parameters. A word is
scored by the longest kept context before it. Distributions are discounted, and what the
discount frees goes to the words not listed for the context, in the proportions of the
suffix, so every state sums to one.

Every run of words seen a fixed number of times takes part, so the tree grows with the corpus.
It is a table of weights: what a listed run changes in the score of its last word, and what a
kept context changes for the word behind it. The score of a text is the sum of the weights
of its runs. The weights of frequent runs are broadcast, in bounded number. The others stay in a table, dealt
to buckets by a hash of the run, and texts send the runs that they need looked up to these buckets. Runs are
counted in a few passes over the texts, and texts are scored in shares, so that neither needs much disk at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import arrays
from tessera.llm.tables import discard, hash_filter, may_hold, saved

#: Tokens of the corpus for each bucket of runs, which a task counts together.
BUCKET_TOKENS = 1 << 20
#: Runs that a task counts at once; of single words, four times as many.
_TOGETHER = 1 << 18
#: Bytes of text that a task looks through at once. Its arrays take over a hundred times as much, and stay with idle workers.
_SLICE = arrays.SLICE_BYTES // 4
#: Passes in which runs of one length are counted, each with an equal share of the buckets.
_COUNT_PASSES = 2
#: Shares of the texts that are scored one after the other.
_PASSES = 4
#: Runs that are looked up at once.
_LOOKED_UP = 1 << 22
#: The token that closes every text.
END = np.uint64(0x5DEECE66D)


def _find(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of ``wanted`` in the sorted ``values``, -1 where absent."""
    if not len(values):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return np.where(values[at] == wanted, at, -1)


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each run; larger keys have no smaller buckets."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _blobs(*columns: np.ndarray, cuts: np.ndarray) -> list[pa.Array]:
    """Every column cut into binary values, the first from ``cuts[0]`` to ``cuts[1]``."""
    return [pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64) * x.itemsize), pa.py_buffer(x)]).cast(
        pa.binary()) for x in columns]


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers in all binary values of a column."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _longer(context: np.ndarray, token: np.ndarray) -> np.ndarray:
    """Hash of a context with one more token behind it."""
    return arrays.mix(context * np.uint64(0x9E3779B97F4A7C15) + token)


@dataclass
class SuffixTree:
    """The corpus totals, the weights of frequent runs by sorted ``keys``, and a filter of all runs with weights.

    The table of all weights has them in ``buckets`` rows at most.

    ``counts`` is 0 for runs of several words. ``own`` is what a run changes for its last word, and
    ``rest`` what it changes for the next one. A single word changes the score of an unseen word, ``unseen``.
    """
    keys: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    rest: np.ndarray
    known: np.ndarray
    total: int
    distinct: int
    unseen: float
    depth: int
    buckets: int


def _stream(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every token, each text closed by END."""
    rows, hashes, _, _ = arrays.words(data, offsets, arrays.UNSPACED)
    texts = np.arange(len(offsets) - 1)
    at = np.searchsorted(rows, texts, "right")
    return np.insert(rows, at, texts), np.insert(hashes, at, END)


def _runs(rows: np.ndarray, tokens: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For lengths 1 to ``longest``: the hash of the run that starts at each token, and whether one text holds it."""
    keys = tokens
    for n in range(1, longest + 1):
        if n > 1:
            keys = _longer(keys[:-1], tokens[n - 1:])
        yield keys, rows[n - 1:] == rows[:len(keys)]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the single words of some megabytes of text at a time."""
    def counted(found: list[np.ndarray]) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(found), return_counts=True)
        found.clear()
        return pa.RecordBatch.from_arrays([arrays.signed(keys), pa.array(n)], ["key", "n"])

    found, size = [], 0
    for batch in batches:
        for _, data, offsets in arrays.text_slices(batch.column(0), _SLICE):
            found.append(_stream(data, offsets)[1])
            size += len(found[-1])
            if size >= 4 * _TOGETHER:
                yield counted(found)
                size = 0
    if found:
        yield counted(found)


def _count_runs(length: int, shorter: np.ndarray, buckets: int, turn: int, turns: int):
    """Task function: counts of the runs of one length whose two shorter runs the filter may hold, in every ``turns``-th bucket.

    A run is given by its context and its last word. A row holds many runs of one bucket, ordered by context,
    which takes much less room in a shuffle than a row for each run.
    """
    def packed(found: list[np.ndarray]) -> pa.RecordBatch:
        keys, contexts, tokens = np.concatenate(found, axis=1)
        found.clear()
        _, first, n = np.unique(keys, return_index=True, return_counts=True)
        bucket = _bucket(keys[first], buckets)
        order = np.lexsort((contexts[first], bucket))
        used, starts = np.unique(bucket[order], return_index=True)
        first = first[order]
        blobs = _blobs(contexts[first], tokens[first], n[order], cuts=np.r_[starts, len(order)])
        return pa.RecordBatch.from_arrays([pa.array(used), *blobs], ["bucket", "contexts", "tokens", "counts"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for _, data, offsets in arrays.text_slices(batch.column(0), _SLICE):
                rows, tokens = _stream(data, offsets)
                *_, (contexts, _), (keys, whole) = _runs(rows, tokens, length)
                often = may_hold(shorter, contexts)
                at = np.flatnonzero(whole & often[:-1] & often[1:])
                at = at[_bucket(keys[at], buckets) % turns == turn]
                found.append(np.stack([keys[at], contexts[at], tokens[at + length - 1]]))
                size += len(at)
                if size >= _TOGETHER:
                    yield packed(found)
                    size = 0
        if found:
            yield packed(found)
    return scan


def _frequent(least: int):
    """Group function: the runs of a bucket that are counted ``least`` times in all."""
    def add(table: pa.Table) -> pa.Table:
        contexts, tokens, n = (_joined(table[c], np.uint64) for c in ("contexts", "tokens", "counts"))
        keys, first, place = np.unique(_longer(contexts, tokens), return_index=True, return_inverse=True)
        n = np.bincount(place, n, len(keys)).astype(np.int64)
        often = n >= least
        return pa.table({"key": arrays.signed(keys[often]), "n": n[often], "context": arrays.signed(contexts[first[often]]),
                         "token": arrays.signed(tokens[first[often]])})
    return add


def _suffix(suffix_of_context: pd.Series, token: pd.Series) -> pd.Series:
    """A run without its first word: the context without it, and the last word behind."""
    context, last = (x.to_numpy(np.int64).view(np.uint64) for x in (suffix_of_context, token))
    return pd.Series(_longer(context, last).view(np.int64))


def _filter(rows: DataFrame) -> np.ndarray:
    """A filter of the keys of ``rows`` with 16 bits or more for each, up to 32 MB."""
    return hash_filter(rows, "key", 1 << min(28, max(16, (16 * rows.count()).bit_length())))


def _level(runs: DataFrame, shorter: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep the contexts of one length that pass the test.

    ``runs`` has ``key``, ``n``, ``context`` and ``token``; ``shorter`` has ``key``, ``n``, ``score`` and ``suffix`` (the key
    without the first word; single words have no such column) of the runs that are one word shorter. Returns the runs with their ``score`` and their weight ``own``, which is
    NULL if the context is not kept, and the kept contexts with their weight ``rest``.
    """
    words = "suffix" not in shorter.columns
    contexts = shorter.select(F.col("key").alias("context"), F.col("n").alias("total"), *([] if words else [F.col("suffix").alias("rest_of_context")]))
    linked = runs.join(contexts, "context").withColumn("suffix", F.col("token") if words else F.pandas_udf(_suffix, "bigint")("rest_of_context", "token"))
    parents = shorter.select(F.col("key").alias("suffix"), F.col("score").alias("parent"))
    rows = saved(linked.join(parents, "suffix").select("key", "n", "context", "total", "suffix", "parent"), "tree-runs")
    share, expected = F.col("n") / F.col("total"), F.pow(F.lit(10.0), "parent")
    sums = rows.groupBy("context", "total").agg(
        F.count("*").alias("size"), (1 - F.sum(share)).alias("left"), F.greatest(1 - F.sum(expected), F.lit(1e-9)).alias("left_expected"),
        F.sum(share * F.log(share / expected)).alias("gain"), F.sum((F.col("n") - 0.5) / F.col("total")).alias("listed"))
    gain = F.col("gain") + F.when(F.col("left") > 1e-9, F.col("left") * F.log(F.col("left") / F.col("left_expected"))).otherwise(0)
    kept = saved(sums.where(F.col("total") * gain > 0.5 * F.col("size") * F.log(F.greatest("total", F.lit(2)))).select(
        "context", "total", F.log10((1 - F.col("listed")) / F.col("left_expected")).alias("rest")), "tree-contexts")
    score = F.log10((F.col("n") - 0.5) / F.col("total"))
    scores = saved(rows.join(kept.drop("total"), "context", "left").select(
        "key", "n", "suffix", F.when(F.col("rest").isNull(), F.col("parent")).otherwise(score).alias("score"),
        (score - F.col("parent") - F.col("rest")).alias("own")), "tree-scores")
    discard(rows)
    return scores, kept


def _packed_weights(table: pa.Table) -> pa.Table:
    """Group function: the weights of a bucket as one row, ordered by run."""
    keys, at = np.unique(np.asarray(table["key"]).view(np.uint64), return_inverse=True)
    n, weight = (np.bincount(at, np.asarray(table[c]), len(keys)).astype(kind) for c, kind in (("n", np.int64), ("weight", np.float64)))
    return pa.table([table["bucket"].combine_chunks()[:1], *_blobs(keys, n, weight, cuts=np.array([0, len(keys)]))], ["bucket", "known", "n", "weight"])


def fit_suffix_tree(texts: DataFrame, text: str = "text", depth: int = 3, least: int = 4,
                    shared: float = 5e-7) -> tuple[SuffixTree, DataFrame]:
    """Learn a tree from all rows of ``texts``; also returns the table of all weights, a row for each bucket of runs.

    Runs of up to ``depth`` words and a successor take part when seen ``least`` times, at any size of the
    corpus. Runs that make up a share of ``shared`` of all tokens are broadcast, which are at most
    ``1 / shared`` of each length; this does not change any score.
    """
    rows = texts.select(F.col(text).alias("text"))

    words = saved(rows.mapInArrow(_count_words, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")), "word-counts")
    total, distinct, ones, twos = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    discount = ones / (ones + 2 * twos) if ones and twos else 0.5
    unseen = float(np.log10(max(discount * distinct, 1e-9) / total)) if total else 0.0

    counts, filters = [], [_filter(words.where(F.col("n") >= least))]
    buckets = 1 + total // BUCKET_TOKENS
    for length in range(2, depth + 2):
        turns = min(_COUNT_PASSES, buckets)
        counts.append([saved(rows.mapInArrow(
            _count_runs(length, filters[-1], buckets, turn, turns), "bucket bigint, contexts binary, tokens binary, counts binary").groupBy(
            "bucket").applyInArrow(_frequent(least), "key bigint, n bigint, context bigint, token bigint"), "run-counts") for turn in range(turns)])
        filters.append(_filter(reduce(DataFrame.unionAll, counts[-1])))

    none = F.lit(0.0)
    shorter = words.withColumn("score", F.log10((F.col("n") - discount) / max(1, total)))
    weights = [shorter.select("key", F.col("n").alias("seen"), "n", (F.col("score") - unseen).alias("own"), none.alias("rest"))]
    used = [words]
    for found in counts:
        shorter, kept = _level(reduce(DataFrame.unionAll, found), shorter)
        discard(*found)
        used += [shorter, kept]
        weights += [shorter.where("own is not null").select("key", F.col("n").alias("seen"), F.lit(0).alias("n"), "own", none.alias("rest")),
                    kept.select(F.col("context").alias("key"), F.col("total").alias("seen"), F.lit(0).alias("n"), none.alias("own"), "rest")]
    table = reduce(DataFrame.unionAll, weights)
    often = table.where(F.col("seen") >= total * shared).drop("seen").toArrow()
    keys, at = np.unique(often["key"].to_numpy().view(np.uint64), return_inverse=True)
    n, own, rest = (np.bincount(at, often[c].to_numpy(), len(keys)).astype(float) for c in ("n", "own", "rest"))
    tree = SuffixTree(keys, n, own, rest, _filter(table), total, distinct, unseen, depth, 1 + total // (2 * BUCKET_TOKENS))
    bucket = F.shiftright(F.shiftrightunsigned("key", 32) * F.lit(tree.buckets), 32)
    packed = saved(table.select(bucket.alias("bucket"), "key", "n", (F.col("own") + F.col("rest")).alias("weight")).groupBy("bucket").applyInArrow(
        _packed_weights, "bucket bigint, known binary, n binary, weight binary"), "tree-weights")
    discard(*used)
    return tree, packed


_SCORED = {"row": pa.int64(), "n_tokens": pa.int64(), "n_known": pa.int64(), "base": pa.float64(), "score": pa.float64()}
_RARE = {"bucket": pa.int64(), "first": pa.int64(), "keys": pa.binary(), "places": pa.binary(), "times": pa.binary()}


def _score(shared):
    """Task function: a row for each text with the sums over its frequent runs, and rows of rare runs to look up.

    The latter have a ``bucket``. They hold many runs of some megabytes of text, and their places, counted from the row ``first``.
    """
    def packed(found: list[np.ndarray], first: int, kind: pa.DataType) -> pa.RecordBatch:
        places, keys = np.concatenate(found, axis=1)
        found.clear()
        order = np.lexsort((places, keys))
        places, keys = places[order], keys[order]
        new = np.flatnonzero(np.r_[True, (places[1:] != places[:-1]) | (keys[1:] != keys[:-1])][:len(keys)])
        times = np.diff(np.r_[new, len(keys)]).astype(np.int32)
        places, keys = places[new].astype(np.uint32), keys[new]
        used, starts = np.unique(_bucket(keys, shared.value.buckets), return_index=True)
        return pa.RecordBatch.from_arrays(
            [pa.nulls(len(used), x) for x in (kind, *_SCORED.values())] + [pa.array(used), pa.array(np.full(len(used), first))]
            + _blobs(keys, places, times, cuts=np.r_[starts, len(keys)]), ["id", *_SCORED, *_RARE])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value
        next_row = start = TaskContext.get().partitionId() << 40
        found, waiting, kind = [], 0, None
        for batch in batches:
            kind = batch.column(0).type
            for first, data, offsets in arrays.text_slices(batch.column(1), _SLICE):
                size = len(offsets) - 1
                rows, tokens = _stream(data, offsets)
                owners, keys = [], []
                for run, whole in _runs(rows, tokens, tree.depth + 1):
                    at = np.flatnonzero(whole)
                    at = at[may_hold(tree.known, run[at])]
                    owners.append(rows[at])
                    keys.append(run[at])
                owner, key = np.concatenate(owners), np.concatenate(keys)
                at = _find(tree.keys, key)
                found.append(np.stack([(owner[at < 0] + (next_row - start)).astype(np.uint64), key[at < 0]]))
                waiting += found[-1].shape[1]
                often, at = owner[at >= 0], at[at >= 0]
                n_tokens = np.bincount(rows, minlength=size)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, size), pa.array(np.arange(next_row, next_row + size)),
                    pa.array(n_tokens), pa.array(np.bincount(often, tree.counts[at] > 0, size).astype(np.int64)),
                    pa.array(np.bincount(often, np.log10(tree.counts[at] + 1), size), pa.float64()),
                    pa.array(n_tokens * tree.unseen + np.bincount(often, tree.own[at] + tree.rest[at], size)),
                    *[pa.nulls(size, x) for x in _RARE.values()]], ["id", *_SCORED, *_RARE])
                next_row += size
                if waiting >= _TOGETHER:
                    yield packed(found, start, kind)
                    start, waiting = next_row, 0
        if waiting:
            yield packed(found, start, kind)
    return scan


def _look_up(rare: pa.Table, weights: pa.Table) -> pa.Table:
    """Group function: what the rare runs of one bucket add to each text."""
    sizes = [len(x) // 4 for x in rare["times"].to_pylist()]
    row = np.repeat(np.asarray(rare["first"]), sizes) + _joined(rare["places"], np.uint32)
    at = _find(_joined(weights["known"], np.uint64), _joined(rare["keys"], np.uint64))
    there = at >= 0
    at, times = at[there], _joined(rare["times"], np.int32)[there]
    n, weight = _joined(weights["n"], np.int64)[at], _joined(weights["weight"], np.float64)[at]
    rows, place = np.unique(row[there], return_inverse=True)
    known, base, score = (np.bincount(place, times * x, len(rows)) for x in (n > 0, np.log10(n + 1), weight))
    return pa.table({"row": rows, "more_known": known.astype(np.int64), "more_base": base.astype(float), "more_score": score.astype(float)})


def score_texts(docs: DataFrame, tree: SuffixTree, weights: DataFrame, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Tokens are the words between ASCII white space, A-Z lower-cased, and one end token. ``score`` is
    the log10 probability of the text in the tree, all unseen words being one symbol.
    ``base_score`` is that of single words with one added to every count, to compare with. NULL
    counts as empty text, which is the end token alone. Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(tree)
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, row bigint, n_tokens bigint, n_known bigint, base double, score double, "
              "bucket bigint, first bigint, keys binary, places binary, times binary")
    sums, parts = ("more_known", "more_base", "more_score"), []
    for i in range(_PASSES):
        share = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(_PASSES)) == i)
        scored = saved(share.mapInArrow(_score(shared), schema), "text-scores")
        rare = scored.where("bucket is not null").select("bucket", *list(_RARE)[1:])
        # A bucket with very many runs to look up is dealt to several tasks, each with the weights.
        groups = F.broadcast(rare.groupBy("bucket").agg((1 + F.floor(F.sum(F.length("times")) / (4 * _LOOKED_UP))).alias("groups")))
        asked = rare.join(groups, "bucket").withColumn("group", F.pmod(F.xxhash64("first"), F.col("groups"))).drop("groups")
        offered = weights.join(groups, "bucket").withColumn("group", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("groups") - 1))).drop("groups")
        more = asked.groupBy("bucket", "group").cogroup(offered.groupBy("bucket", "group")).applyInArrow(
            _look_up, "row bigint, more_known bigint, more_base double, more_score double").groupBy("row").agg(*[F.sum(c).alias(c) for c in sums])
        parts.append(saved(scored.where("bucket is null").select("id", *_SCORED).join(more, "row", "left").drop("row"), "rare-scores"))
        discard(scored)
    more = {c: F.coalesce(c, F.lit(0)) for c in sums}
    return reduce(DataFrame.unionAll, parts).select(
        F.col("id").alias(doc_id), "n_tokens", (F.col("n_known") + more["more_known"]).alias("n_known"),
        (F.col("base") + more["more_base"] - F.col("n_tokens") * float(np.log10(tree.total + tree.distinct + 1))).alias("base_score"),
        (F.col("score") + more["more_score"]).alias("score"))
