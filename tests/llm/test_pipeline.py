"""Each stage of the corpus pipeline on made-up documents: missing, empty and repeated texts, and an empty table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from tests.llm.conftest import prose

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture
def base_dir(spark, tmp_path, rng):
    item = " ".join(f"item{i}" for i in range(14))
    spark.createDataFrame([("b1", item), ("b2", None), ("b3", "")], "item_id string, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    return str(tmp_path), item


def kept(df):
    assert df.columns == COLUMNS
    return sorted((r["doc_id"], r["text"]) for r in df.collect())


def test_language_stage(spark, documents, base_dir):
    docs = documents(["good text here", None, "", "12 34 !", "more text", "more text"])
    assert [i for i, _ in kept(pipeline.keep_identified(spark, docs, base_dir[0]))] == [0, 4, 5]
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert [i for i, _ in kept(pipeline.keep_identified(spark, unlabelled, base_dir[0]))] == [0, 4, 5]
    filled = pipeline.keep_identified(spark, docs.withColumn("lang", F.expr("if(doc_id = 4, null, lang)")), base_dir[0])
    assert {r["lang"] for r in filled.collect()} == {"en"}
    assert kept(pipeline.keep_identified(spark, docs.limit(0), base_dir[0])) == []


def test_line_stage(spark, documents, base_dir):
    line = "A line that several documents share."
    docs = documents([f"one\n{line}", f"two\n{line}", line, f"{line}\nlast", None, "", "same", "same"])
    assert kept(pipeline.drop_repeated_lines(spark, docs, base_dir[0])) == [
        (0, "one"), (1, "two"), (3, f"{line}\nlast"), (4, ""), (5, ""), (6, "same"), (7, "same")]
    assert kept(pipeline.drop_repeated_lines(spark, docs.limit(0), base_dir[0])) == []


def test_near_duplicate_stage(spark, documents, base_dir, rng):
    text, other = prose(rng, 200), prose(rng, 200)
    docs = documents([text, text + " end", other, None, "", ""])
    docs = docs.unionAll(docs.where("doc_id in (0, 2)")).unionAll(docs.where("doc_id = 2").withColumn("doc_id", F.lit(None).cast("bigint")))
    found = pipeline.keep_one_of_each_group(spark, docs, base_dir[0])
    assert sorted((r["doc_id"] is None, r["doc_id"], r["text"] == other) for r in found.where("doc_id is not null").collect()) == [
        (False, 0, False), (False, 2, True), (False, 3, False), (False, 4, False), (False, 5, False)]
    assert found.where("doc_id is null").count() == 1
    assert kept(pipeline.keep_one_of_each_group(spark, docs.limit(0), base_dir[0])) == []


def test_benchmark_stage(spark, documents, base_dir):
    path, item = base_dir
    docs = documents([f"before {item} after", "item1 item2 item3", None, "", "same", "same"])
    assert [i for i, _ in kept(pipeline.drop_benchmark_text(spark, docs, path))] == [1, 2, 3, 4, 5]
    assert kept(pipeline.drop_benchmark_text(spark, docs.limit(0), path)) == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a piece model")
def test_piece_stage(spark, documents, base_dir):
    docs = documents(["some text", None, "", "same", "same"])
    rows = pipeline.encode(spark, docs, base_dir[0]).orderBy("doc_id").collect()
    assert [len(r["pieces"]) == r["n_pieces"] for r in rows] == [True] * 5
    assert rows[0]["n_pieces"] and not rows[1]["n_pieces"] and not rows[2]["n_pieces"] and rows[3]["pieces"] == rows[4]["pieces"]
    assert pipeline.encode(spark, docs.limit(0), base_dir[0]).count() == 0
