"""From raw documents to encoded training text.

Five stages, each ``(spark, docs, base_dir) -> DataFrame``. A stage's result is written as Parquet and
read again as the next one's ``docs``, so a stage can be repeated alone. All but the last return the
columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import benchmark_hits
from tessera.llm.language import fit_languages, identify_language
from tessera.llm.lines import without_repeated_lines
from tessera.llm.near_duplicates import near_duplicate_groups
from tessera.llm.pieces import encode_pieces, load_pieces
from tessera.llm.tables import saved
from tessera.sources.tables import read_table


def keep_identified(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose text has no language, and fill in a missing ``lang``.

    Texts that are NULL or have no letter go. If no document has a ``lang`` to learn from, all others stay without one.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs, model)
    return found.where("lang_pred != 'und'").withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take out lines that three or more documents share; a document left without text goes."""
    rest = without_repeated_lines(docs).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    return rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near duplicates (five-word shingles, similarity 0.8), keep the smallest id.

    Of rows that repeat an id and its text one stays. Rows without an id all stay.
    """
    copies = near_duplicate_groups(docs.select("doc_id", "text")).where("doc_id != component_id").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(
        kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that contain ten words in a row, or all words of a shorter item, of the benchmark."""
    hits = benchmark_hits(docs, read_table(spark, base_dir, "benchmark")).where(F.size("spans") > 0).select("doc_id")
    return docs.join(hits.distinct(), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents as ids of subword pieces, with the model in the folder that ``TOKENIZER_DIR`` names."""
    model = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode_pieces(docs, model).select("doc_id", "lang", "source", F.size("pieces").alias("n_pieces"), "pieces")


STAGES = [
    ("language", keep_identified),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_text),
    ("pieces", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table below ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), f"pipeline-{name}")
    return docs
