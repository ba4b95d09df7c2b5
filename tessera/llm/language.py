"""Language identification by word frequencies, backing off to character n-grams.

A known word is scored by its log frequency in each language. An unknown one is scored by
its character n-grams of the greatest length that the model knows, from five down to one.
Words and n-grams are told apart by 64-bit hashes, and many texts are scored at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import arrays

LONGEST_GRAM = 5
#: Bytes of words: ASCII letters and all non-ASCII characters.
_LETTERS = arrays.byte_set((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
#: Bytes of text whose equal words are counted or scored together.
_TOGETHER = 4 << 20


def _characters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word number and hash of each character of the words, with a space before and behind each word."""
    text = data.tobytes()
    words = [text[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
    codes = np.frombuffer(f" {'  '.join(words)} ".encode("utf-32-le", "replace"), np.uint32)
    return np.repeat(np.arange(len(words)), [len(w) + 2 for w in words]), arrays.mix(codes.astype(np.uint64))


@dataclass
class LanguageModel:
    """Log frequencies per language: one row of ``weights`` for each word or n-gram, by their sorted hashes."""
    languages: list[str]
    keys: np.ndarray
    weights: np.ndarray

    def _known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes the model knows, and the places of those."""
        if not len(self.keys):
            return np.zeros(len(hashes), bool), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        known = self.keys[at] == hashes
        return known, at[known]

    def _unseen(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Mean weights of the longest known n-grams of each word; zeros if there are none."""
        out = np.zeros((len(starts), len(self.languages)), np.float32)
        word, codes = _characters(data, starts, ends)
        for n in range(LONGEST_GRAM, 0, -1):
            first, grams = arrays.ngrams(word, codes, n)
            known, at = self._known(grams)
            owner = word[first[known]]
            times = np.bincount(owner, minlength=len(starts))
            found = times > 0
            for i in range(len(self.languages)):
                out[found, i] = np.bincount(owner, self.weights[at, i], len(starts))[found] / times[found]
            rest = ~found[word]
            word, codes = word[rest], codes[rest]
        return out

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each of many texts the number of the likeliest language, -1 without letters, and its share of confidence."""
        size = len(offsets) - 1
        rows, hashes, starts, ends = arrays.words(data, offsets, _LETTERS)
        letters = np.bincount(rows, data[starts] < 0x80, size) > 0
        for i in np.flatnonzero((np.bincount(rows, minlength=size) > 0) & ~letters):
            letters[i] = any(map(str.isalpha, data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace")))
        if not self.languages or not letters.any():
            return np.full(size, -1), np.zeros(size)
        distinct, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        known, at = self._known(distinct)
        weights = np.empty((len(distinct), len(self.languages)), np.float32)
        weights[known] = self.weights[at]
        new = first[~known]
        weights[~known] = self._unseen(data, starts[new], ends[new])
        mean = np.stack([np.bincount(rows, weights[back, i], size) for i in range(len(self.languages))], axis=1)
        mean /= np.maximum(1, np.bincount(rows, minlength=size))[:, None]
        share = np.exp(mean - mean.max(axis=1)[:, None])
        best = share.argmax(axis=1)
        return np.where(letters, best, -1), np.where(letters, 1 / share.sum(axis=1), 0)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: how often each language has each word (length 0) and each n-gram."""
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        for first, data, offsets in arrays.text_slices(pc.utf8_lower(batch.column(1)), _TOGETHER):
            rows, hashes, starts, ends = arrays.words(data, offsets, _LETTERS)
            of_row = langs.indices.to_numpy()[first:first + len(offsets) - 1][rows]
            for i in np.unique(of_row):
                own = np.flatnonzero(of_row == i)
                words, at, times = np.unique(hashes[own], return_index=True, return_counts=True)
                found = [(0, words, times)]
                word, codes = _characters(data, starts[own[at]], ends[own[at]])
                for n in range(1, LONGEST_GRAM + 1):
                    begin, grams = arrays.ngrams(word, codes, n)
                    grams, back = np.unique(grams, return_inverse=True)
                    found.append((n, grams, np.bincount(back, times[word[begin]], len(grams)).astype(np.int64)))
                for n, keys, times in found:
                    lang = pa.DictionaryArray.from_arrays(pa.array(np.zeros(len(keys), np.int32)), langs.dictionary[int(i):int(i) + 1])
                    yield pa.RecordBatch.from_arrays([lang.cast(pa.string()), pa.array(np.full(len(keys), n, np.int32)), arrays.signed(keys),
                                                      pa.array(times)], ["lang", "length", "key", "n"])


def fit_languages(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                  rows_per_language: int = 4000) -> LanguageModel:
    """Learn word and n-gram frequencies from rows that have a text and a language.

    The model is fitted on a sample of about ``rows_per_language`` rows of each language, picked by a hash of the
    id, which also bounds its size. It knows every word and n-gram that a language has twice or more in the sample.
    Without usable rows the model knows no language.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.col(doc_id).alias("id")).where(
        "lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0, np.uint64), np.zeros((0, 0), np.float32))
    rates = F.create_map(*[F.lit(x) for k in languages for x in (k, int(1e6 * min(1, rows_per_language / sizes[k])))])
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.element_at(rates, F.col("lang")))
    counts = sample.select("lang", "text").mapInArrow(_count, "lang string, length int, key bigint, n bigint").groupBy(
        "lang", "length", "key").agg(F.sum("n").alias("n")).where("n > 1").toArrow()
    keys, first, back = np.unique(counts["key"].to_numpy().view(np.uint64), return_index=True, return_inverse=True)
    lengths = counts["length"].to_numpy()[first]
    weights = np.full((len(keys), len(languages)), 0.1)
    place = pc.index_in(counts["lang"].combine_chunks(), pa.array(languages)).to_numpy()
    weights[back, place] += counts["n"].to_numpy()
    for n in range(LONGEST_GRAM + 1):
        weights[lengths == n] = np.log(weights[lengths == n] / weights[lengths == n].sum(axis=0))
    return LanguageModel(languages, keys, weights.astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), computed from the whole text alone.

    A NULL text, or one without letters, is ``und`` with score 0, and so is every text if the model knows no language.
    Columns of those names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array([*shared.value.languages, "und"])
        for texts in batches:
            found = [shared.value.predict(data, offsets) for _, data, offsets in arrays.text_slices(pc.utf8_lower(texts), _TOGETHER)]
            best, score = np.concatenate([np.zeros((2, 0)), *map(np.stack, found)], axis=1)
            lang = names.take(pa.array(np.where(best < 0, len(names) - 1, best).astype(np.int64)))
            yield pa.StructArray.from_arrays([lang, pa.array(score)], ["lang", "score"])

    # Each text is scored once, also where rows are then picked by the result.
    return docs.withColumn("_found", predicted.asNondeterministic()(text)).withColumns(
        {"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}).drop("_found")
