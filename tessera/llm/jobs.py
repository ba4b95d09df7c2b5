"""Jobs over the text tables, each ``(spark, base_dir) -> DataFrame`` over whole tables."""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.archives import read_records, write_archives
from tessera.llm.codebooks import compress_vectors
from tessera.llm.decontamination import benchmark_hits, covered
from tessera.llm.language import fit_languages, identify_language
from tessera.llm.lines import without_repeated_lines
from tessera.llm.near_duplicates import near_duplicate_groups
from tessera.llm.packing import pack_pieces, token_pieces
from tessera.llm.pieces import decode_pieces, encode_pieces, load_pieces
from tessera.llm.repeated_passages import repeated_passages
from tessera.llm.resampling import fit_ngram_models, gumbel_top_k, importance_weights
from tessera.llm.suffix_tree import fit_suffix_tree, score_texts
from tessera.llm.tables import saved
from tessera.operators.joins import bounded_broadcast
from tessera.session import new_work_dir
from tessera.sources.tables import read_table


def _fold(parts: int, doc_id: str = "doc_id") -> Column:
    """A fixed split of documents: the CRC-32 of the id as text, modulo ``parts``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents contain passages of benchmark items, and how many of their words that hits."""
    hits = benchmark_hits(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    n_hit = covered(F.col("spans"))
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (n_hit > 0).alias("contaminated"), "items")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is kept out of the training."""
    docs = read_table(spark, base_dir, "documents")
    held_out = _fold(5) == 0
    model = fit_languages(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_line_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the lines that three or more of them share, as a digest of the kept text."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of the documents is kept out of the training."""
    docs = read_table(spark, base_dir, "documents")
    held_out = _fold(7) == 2
    tree, counts = fit_suffix_tree(docs.where(~held_out))
    return score_texts(docs, tree, counts).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(tree.total).cast("bigint").alias("train_tokens"),
        "base_score", "score")


def quality_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents sampled for their likeness to good, harmless text.

    Classes are good and harmless, poor, and toxic text, told apart by their words and word pairs. As many documents are drawn as are more
    likely than not to belong to the first class.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").where("quality is not null and toxic is not null")
    kind = F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 0, 1).otherwise(0)
    sizes = dict(map(tuple, labels.groupBy(kind).count().collect()))
    shares = [sizes.get(i, 0) / max(1, sum(sizes.values())) for i in range(3)]
    models = fit_ngram_models(docs, labels, kind, 3, longest=2, size=1 << 20)
    weighted = saved(importance_weights(docs, models, shares, longest=2).drop("text"), "importance-weights")
    likely = F.col("log_weight") + math.log(max(shares[0], 1e-9)) > math.log(0.5)
    return gumbel_top_k(weighted, weighted.where(likely).count())


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as web archives in the shared folder, and read every record back."""
    pages = read_table(spark, base_dir, "pages")
    records = read_records(write_archives(pages, new_work_dir(spark, "page-archives")))
    kind = pages.schema["page_id"].dataType
    return records.select(F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast(kind).alias("refers_to"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles, directly or through others."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"), shingle=4, percent=85)


def repeated_passage_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that several documents hold, or one document holds again."""
    return repeated_passages(read_table(spark, base_dir, "documents"))


def piece_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as ids of subword pieces, and whether decoding gives its text back.

    The model is ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    encoded = decode_pieces(encode_pieces(docs, pieces), pieces)
    return encoded.select("doc_id", F.size("pieces").cast("bigint").alias("n_pieces"), "pieces",
                          (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("round_trip"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the tokens of every document go in training sequences of 2048 tokens.

    The tokenizer is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names; token 0 closes each document.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding as 16 bytes, one for each part, with the error of its code and that of all codes of its label."""
    codes, books = compress_vectors(read_table(spark, base_dir, "embeddings").select("vec_id", "label", "embedding"))
    errors = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(bounded_broadcast(errors), F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))
