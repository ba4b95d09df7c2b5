"""Choosing documents like a target collection by importance resampling.

Every class of labelled text gets a generative model: independent draws of hashed n-grams.
The raw collection is a mixture of the classes, the target is one of them. A document's weight
is the ratio of its probabilities under target and raw, and the ``k`` largest weights after
adding Gumbel noise are a sample without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm import arrays
from tessera.llm.tables import saved


def _buckets(data: np.ndarray, offsets: np.ndarray, longest: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every n-gram of up to ``longest`` words."""
    rows, hashes, _, _ = arrays.words(data, offsets, arrays.UNSPACED)
    found = [arrays.ngrams(rows, hashes, n) for n in range(1, longest + 1)]
    return (np.concatenate([rows[at] for at, _ in found]),
            (np.concatenate([grams for _, grams in found]) % np.uint64(size)).astype(np.int64))


def _counts(classes: int, longest: int, size: int):
    """Task function: n-grams per class and bucket, summed over the task's texts."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(classes * size, np.int64)
        for batch in batches:
            kind = np.asarray(batch.column(0))
            for first, data, offsets in arrays.text_slices(batch.column(1)):
                rows, bucket = _buckets(data, offsets, longest, size)
                total += np.bincount(kind[first + rows] * size + bucket, minlength=classes * size)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["place", "n"])
    return scan


def fit_ngram_models(docs: DataFrame, labels: DataFrame, kind: Column, classes: int, doc_id: str = "doc_id", text: str = "text",
                     rows_per_class: int = 5000, longest: int = 1, size: int = 1 << 16) -> np.ndarray:
    """Log shares of ``size`` buckets in each class, one row a class; ``kind`` numbers the classes of ``labels`` from 0.

    Fitted on about ``rows_per_class`` texts of each class, picked by a hash of the id, so the list of
    picked ids is small enough to broadcast. Buckets in which a class differs from the first one by less
    than chance or a factor of four take the first one's share; else such differences add up in long texts. Labels without a class are ignored; a class without
    texts gets equal shares.
    """
    rows = labels.select(F.col(doc_id).alias("id"), kind.cast("bigint").alias("kind")).where("id is not null and kind is not null")
    sizes = {r["kind"]: r["count"] for r in rows.groupBy("kind").count().collect()}
    total = np.zeros((classes, size))
    if sizes:
        rates = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, int(1e6 * min(1, rows_per_class / n)))])
        sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.element_at(rates, F.col("kind")))
        texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(sample), "id")
        found = texts.select("kind", "text").mapInArrow(_counts(classes, longest, size), "place bigint, n bigint").groupBy(
            "place").agg(F.sum("n").alias("n")).toArrow()
        np.put(total, found["place"].to_numpy(), found["n"].to_numpy())
    total += 0.5
    shares = total / total.sum(axis=1, keepdims=True)
    expected = shares[0] * total.sum(axis=1, keepdims=True)
    chance = (np.abs(total - expected) < 5 * np.sqrt(expected + 1)) | (np.abs(np.log(total / expected)) < np.log(4))
    shares = np.where(chance, shares[0], shares)
    return np.log(shares / shares.sum(axis=1, keepdims=True))


def importance_weights(docs: DataFrame, models: np.ndarray, shares: list[float], text: str = "text",
                       longest: int = 1) -> DataFrame:
    """``docs`` with ``log_weight``: log of the probability under the first class over that under the mixture."""
    shared = docs.sparkSession.sparkContext.broadcast(models)
    prior = np.log(np.maximum(shares, 1e-9))

    @F.pandas_udf("double")
    def weight(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        logs = shared.value
        for texts in batches:
            out = np.zeros(len(texts))
            for first, data, offsets in arrays.text_slices(pa.array(texts, pa.large_string())):
                n = len(offsets) - 1
                rows, bucket = _buckets(data, offsets, longest, logs.shape[1])
                each = np.stack([np.bincount(rows, model[bucket], n) for model in logs])
                out[first:first + n] = each[0] - np.logaddexp.reduce(each + prior[:, None], axis=0)
            yield pd.Series(out)

    return docs.withColumn("log_weight", weight(text))


def gumbel_top_k(weighted: DataFrame, k: int, doc_id: str = "doc_id", seed: int = 0) -> DataFrame:
    """The ``k`` rows with the largest ``log_weight`` plus Gumbel noise, which a hash of id and seed fixes.

    Rows are ordered across partitions, and only the number of rows of each partition is collected.
    Ties are ordered by id. Fewer rows than ``k`` are all returned.
    """
    uniform = (F.pmod(F.xxhash64(F.col(doc_id), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = weighted.withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform)))
    order = [F.desc("draw"), F.col(doc_id)]
    placed = saved(drawn.repartitionByRange(*order).sortWithinPartitions(*order).withColumns(
        {"_part": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}), "drawn-documents")
    last, left = -1, k
    for part, n in sorted(map(tuple, placed.groupBy("_part").count().collect())):
        last = part
        if n >= left:
            break
        left -= n
    cut = (last << 33) + left
    return placed.where(F.col("_place") < cut).drop("_part", "_place")
