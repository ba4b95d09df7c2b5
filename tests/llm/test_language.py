from __future__ import annotations

import os

from tessera.llm.jobs import document_languages
from tessera.llm.language import fit_languages, identify_language
from tests.llm.conftest import ODD_TEXTS


def test_held_out_accuracy(spark, sf001):
    truth = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    rows = document_languages(spark, sf001).join(truth, "doc_id").where("held_out").collect()
    assert len(rows) > 150
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_known_words_unknown_words_and_odd_texts(documents):
    # Two made-up languages, told apart by their words and syllables.
    texts = ["bala balo bala belo"] * 5 + ["kiri kuri kiri kure"] * 5
    from pyspark.sql import functions as F
    docs = documents(texts).withColumn("lang", F.when(F.col("doc_id") < 5, "b").when(F.col("doc_id") < 10, "k"))
    model = fit_languages(docs)
    tested = documents(["bala", "Balabelo!", "KIRI kure", "kurikuri", *ODD_TEXTS], score="text", _x=1)
    rows = {r["doc_id"]: r for r in identify_language(tested, model).collect()}
    assert [rows[i]["lang_pred"] for i in range(4)] == ["b", "b", "k", "k"]
    for i, text in enumerate(ODD_TEXTS, 4):
        no_letters = not any(c.isalpha() for c in text or "")
        assert (rows[i]["lang_pred"] == "und") == no_letters
        assert (rows[i]["score"] == 0) == no_letters


def test_without_training_rows_every_text_is_undetermined(documents):
    model = fit_languages(documents([None]))
    assert [r["lang_pred"] for r in identify_language(documents(["some text"]), model).collect()] == ["und"]
