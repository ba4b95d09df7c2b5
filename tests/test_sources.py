"""Round trips: tables written as delimited text read back through the scans to the same rows."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, _parse_datatype_string

from tessera.plans.ratings import valid_ratings
from tessera.plans.text import clean_word_list
from tessera.session import saved
from tessera.sources.delimited import (column_types, scan_csv_inferred, scan_delimited_lines, scan_mixed_delimiter,
                                       scan_typed_delimited, scan_word_list)
from tessera.sources.sinks import CSV_NULL_MARKER, read_csv_header, sink_csv_header
from tessera.sources.tables import read_table
from tests.conftest import as_multiset

RATING_SCHEMA = StructType([StructField("user_id", StringType()), StructField("movie_id", StringType()),
                            StructField("rating", DoubleType()), StructField("epoch_s", LongType())])


def test_mixed_delimiter_scan_reads_both_separators(spark, sf001, tmp_path):
    ratings = valid_ratings(read_table(spark, sf001, "rating_lines")).select("user_id", "movie_id", "rating", "epoch_s")
    text = F.when(F.pmod(F.xxhash64("user_id", "movie_id", "epoch_s"), F.lit(2)) == 0,
                  F.concat_ws("::", "user_id", "movie_id", "rating", "epoch_s")).otherwise(
        F.concat_ws(" , ", "user_id", "movie_id", "rating", "epoch_s"))
    ratings.select(text.alias("value")).write.text(str(tmp_path / "shards"))
    back = scan_mixed_delimiter(spark, str(tmp_path / "shards"), RATING_SCHEMA)
    assert as_multiset(back.collect()) == as_multiset(ratings.collect())


def test_delimited_scan_by_position(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "order_lines").select("order_id", "seller_id", "price").filter(
        F.col("price").isNotNull())
    lines.select(F.concat_ws(",", "order_id", "seller_id", "price").alias("value")).write.text(str(tmp_path / "t"))
    schema = StructType([StructField("order_id", StringType()), StructField("seller_id", StringType()),
                         StructField("price", DoubleType())])
    back = scan_delimited_lines(spark, str(tmp_path / "t"), schema)
    assert as_multiset(back.collect()) == as_multiset(lines.collect())


def test_typed_semicolon_scan(spark, sf001, tmp_path):
    products = read_table(spark, sf001, "products").withColumn(
        "product_category_name", F.concat("product_category_name", F.lit(';"a\\b"; ')))
    text = F.concat_ws(";", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in products.columns])
    products.select(text.alias("value")).write.text(str(tmp_path / "p"))
    back = scan_typed_delimited(spark, str(tmp_path / "p"), products.schema, whole="product_category_name")
    assert as_multiset(back.collect()) == as_multiset(products.collect())


def test_a_field_that_holds_the_separator(spark, tmp_path):
    # Made-up lines: separators in the text, at its ends, none at all, too few fields, and empty ones.
    lines = ["1;a;b;c;X;y", "2;;;X;y", "3;a;X;y", "4;;a;;X;y", "5;a", "6", "x; \"q\" ;;", ""]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(str(tmp_path / "t"))
    schema = _parse_datatype_string("id bigint, text string, kind string, mood string")
    back = scan_typed_delimited(spark, str(tmp_path / "t"), schema, whole="text")
    assert [tuple(r) for r in back.collect()] == [
        (1, "a;b;c", "X", "y"), (2, ";".join([""] * 2), "X", "y"), (3, "a", "X", "y"), (4, ";a;", "X", "y"),
        (5, "a", None, None), (6, None, None, None), (None, ' "q" ', None, None), (None, None, None, None)]
    titles = scan_delimited_lines(spark, str(tmp_path / "t"), schema, sep=";", whole="text")
    assert [r["text"] for r in titles.collect()] == ["a;b;c", ";", "a", ";a;", "a", None, '"q"', None]


def test_first_and_last_field_can_hold_the_separator(spark, tmp_path):
    spark.createDataFrame([("a,b,1,2",)], "value string").write.text(str(tmp_path / "t"))
    first = _parse_datatype_string("name string, x int, y int")
    last = _parse_datatype_string("x string, y string, name string")
    assert tuple(scan_delimited_lines(spark, str(tmp_path / "t"), first, whole="name").first()) == ("a,b", 1, 2)
    assert tuple(scan_delimited_lines(spark, str(tmp_path / "t"), last, whole="name").first()) == ("a", "b", "1,2")


def test_narrowest_type_of_each_column(spark):
    columns = {
        "int": ["7", "-2147483648", None, ""], "bigint": ["7", "2147483648"], "double": ["7", "0.5", "1.0E9"],
        "too_large": ["9223372036854775808", "1"], "date": ["2024-02-29", None], "no_date": ["2024-02-29", "2023-02-29"],
        "time": ["2024-02-29 00:00:00"], "mixed_times": ["2024-02-29 00:00:00", "2024-02-29"], "minutes": ["2024-02-29 10:00"],
        "padded": ["7", " 7"], "line_break": ["7\n"], "hex": ["12e4", "1"], "none": [None, ""], "words": ["7", "seven"]}
    n = max(map(len, columns.values()))
    rows = spark.createDataFrame([tuple((v + [None] * n)[i] for v in columns.values()) for i in range(n)],
                                 ", ".join(f"`{c}` string" for c in columns))
    found = {r["column_name"]: (r["data_type"], r["n_filled"]) for r in column_types(rows).collect()}
    assert found == {
        "int": ("int", 2), "bigint": ("bigint", 2), "double": ("double", 3), "too_large": ("double", 2), "date": ("date", 1),
        "no_date": ("string", 2), "time": ("timestamp_ntz", 1), "mixed_times": ("string", 2), "minutes": ("string", 1),
        "padded": ("string", 2), "line_break": ("string", 1), "hex": ("string", 2), "none": ("string", 0), "words": ("string", 2)}
    assert {r["data_type"] for r in column_types(rows.limit(0)).collect()} == {"string"}


def test_headed_csv_with_inferred_types(spark, sf001, tmp_path):
    products = read_table(spark, sf001, "products").select("product_id", "product_weight_gr")
    sink_csv_header(products, str(tmp_path / "c"))
    back = scan_csv_inferred(spark, str(tmp_path / "c"), sep=",", null=CSV_NULL_MARKER)
    assert dict(back.dtypes)["product_weight_gr"] == "int"
    assert as_multiset(back.collect()) == as_multiset(products.collect())
    typed = scan_csv_inferred(spark, str(tmp_path / "c"), sep=",", schema=products.schema)
    assert typed.count() == products.count()


def test_word_list_scan(spark, sf001, tmp_path):
    words = read_table(spark, sf001, "stopwords")
    words.select(F.col("word").alias("value")).coalesce(1).write.text(str(tmp_path / "w"))
    back = scan_word_list(spark, str(tmp_path / "w"))
    assert as_multiset(back.collect()) == as_multiset(clean_word_list(words).collect())


def test_text_that_looks_like_the_null_marker(spark, tmp_path):
    rows = [(1, "\\N"), (2, "\\\\N"), (3, None), (4, ""), (5, "N"), (6, "\\N\n"), (7, "a\\N")]
    table = spark.createDataFrame(rows, "id int, text string")
    sink_csv_header(table, str(tmp_path / "t"))
    assert sorted(map(tuple, read_csv_header(spark, str(tmp_path / "t"), table.schema).collect())) == rows


def test_saved_tables_pass_long_texts_to_workers_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    times = F.when(F.col("id") == 30, 500_000).otherwise(20_000)
    texts = spark.range(60, numPartitions=1).select(F.repeat(F.lit("long text "), times).alias("text"))
    found = [r["n"] for r in saved(texts.mapInArrow(sizes, "n bigint"), "batch-sizes").collect()]
    assert sum(found) == 60 and max(found) <= 12
