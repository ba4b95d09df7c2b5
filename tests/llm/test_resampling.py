from __future__ import annotations

from pyspark.sql import functions as F

from tessera.llm.jobs import quality_sample
from tessera.llm.resampling import fit_ngram_models, gumbel_top_k, importance_weights
from tests.llm.conftest import ODD_TEXTS, prose


def test_held_out_texts_of_the_target_are_chosen(documents, rng):
    # Two made-up classes: ordinary words, and the same with some words of their own.
    texts = [prose(rng, 80, 300) + " junk spam" * (i % 2) * 3 for i in range(400)]
    docs = documents(texts, log_weight=0.0)
    models = fit_ngram_models(docs, docs.where("doc_id < 200"), F.col("doc_id") % 2, 2)
    chosen = gumbel_top_k(importance_weights(docs.where("doc_id >= 200"), models, [0.5, 0.5]), 90).collect()
    assert len(chosen) == 90 and sum(r["doc_id"] % 2 == 0 for r in chosen) >= 86


def test_sampling_is_in_proportion_to_the_weights(spark):
    rows = spark.range(40_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 20_000, F.log(F.lit(4.0))).otherwise(0.0).alias("log_weight"))
    chosen = [r["doc_id"] for r in gumbel_top_k(rows, 1000).collect()]
    assert len(set(chosen)) == 1000
    assert 750 < sum(i < 20_000 for i in chosen) < 850


def test_odd_texts_ties_and_empty_tables(documents):
    models = fit_ngram_models(documents([]), documents([]), F.lit(0), 2)
    docs = importance_weights(documents(ODD_TEXTS), models, [0.5, 0.5])
    assert all(abs(r["log_weight"]) < 1e-6 for r in docs.collect())
    assert gumbel_top_k(docs, 5).count() == 5
    assert gumbel_top_k(docs, 100).count() == len(ODD_TEXTS)
    assert gumbel_top_k(docs.limit(0), 5).count() == 0


def test_runs_of_one_word_are_left_out_of_the_quality_sample(spark, documents, rng, tmp_path):
    # Made-up texts: the poor ones have the words of the good ones, but repeat one word throughout.
    words = [f"w{i}" for i in range(20)]
    texts = [" ".join([words[i // 2 % 20]] * 100 if i % 2 else rng.choices(words, k=100)) for i in range(800)]
    docs = documents(texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.where("doc_id < 400").selectExpr("doc_id", "1 - doc_id % 2 AS quality", "0 AS toxic").write.parquet(str(tmp_path / "labels.parquet"))
    chosen = [r["doc_id"] for r in quality_sample(spark, str(tmp_path)).collect()]
    assert len(chosen) >= 380 and sum(i % 2 for i in chosen) <= 8
