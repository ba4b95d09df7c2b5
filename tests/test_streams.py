"""Streaming and merge jobs: a rerun after a stop neither loses nor double-counts input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import ratings as R
from tessera.plans.reference_sql import REFERENCE_SQL
from tessera.plans.text import review_token_table
from tessera.sources.tables import read_table
from tessera.streaming import commerce as SC
from tessera.streaming import ratings as SR
from tessera.streaming import text as ST
from tessera.streaming.store import table_stream
from tests.conftest import as_multiset, duck_for


def _split_by_shard(spark, base, folder):
    lines = read_table(spark, base, "rating_lines")
    shards = sorted(r[0] for r in lines.select("shard").distinct().collect())
    for i, shard in enumerate(shards):
        lines.filter(F.col("shard") == shard).coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))
    return shards


def _stream_folder(spark, folder):
    schema = "shard string, line_no bigint, line string"
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
            .parquet(folder))


def test_running_stats_resume_after_stop(spark, sf001, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    lines = read_table(spark, sf001, "rating_lines")
    shards = sorted(r[0] for r in lines.select("shard").distinct().collect())
    work = str(tmp_path / "work")
    first, rest = shards[:2], shards[2:]
    for i, shard in enumerate(first):
        lines.filter(F.col("shard") == shard).coalesce(1).write.parquet(str(src / f"p{i:03d}"))
    SR.running_movie_stats(spark, _stream_folder(spark, str(src)), work)
    for i, shard in enumerate(rest, start=len(first)):
        lines.filter(F.col("shard") == shard).coalesce(1).write.parquet(str(src / f"p{i:03d}"))
    got = SR.running_movie_stats(spark, _stream_folder(spark, str(src)), work)
    valid = R.valid_ratings(lines)
    expected = valid.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    assert as_multiset(got.collect()) == as_multiset(expected.select(*got.columns).collect())
    quarantined = spark.read.parquet(os.path.join(work, "quarantine"))
    assert quarantined.count() == R.rejected_rating_lines(lines).count()


def test_daily_counts_leave_out_late_lines(spark, sf001, tmp_path):
    src = tmp_path / "src"
    _split_by_shard(spark, sf001, str(src))
    work = str(tmp_path / "work")
    got = SR.daily_counts_without_late(spark, _stream_folder(spark, str(src)), work)
    valid = R.valid_ratings(read_table(spark, sf001, "rating_lines"))
    late = R.late_rating_lines(valid).select("shard", "line_no")
    kept = valid.join(late, ["shard", "line_no"], "left_anti")
    expected = R.daily_rating_stats(kept)
    assert as_multiset(got.select("day", "n_ratings", "avg_rating").collect()) == \
        as_multiset(expected.select("day", "n_ratings", "avg_rating").collect())
    side = spark.read.parquet(os.path.join(work, "late_lines"))
    assert side.count() == late.count()


def test_shard_merge_is_idempotent(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "rating_lines")
    store = str(tmp_path / "store")
    once = SR.merge_shards(spark, lines, store)
    first = as_multiset(once.collect())
    again = SR.merge_shards(spark, lines, store)
    assert as_multiset(again.collect()) == first
    valid = R.valid_ratings(lines)
    expected = valid.groupBy("movie_id").agg(F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("n_ratings"),
                                             (F.sum("rating") / F.count(F.lit(1))).alias("avg_rating"),
                                             F.max("shard").alias("last_shard"))
    assert first == as_multiset(expected.collect())


def test_monthly_orders_ignore_repeats_across_batches(spark, sf001, tmp_path):
    orders = read_table(spark, sf001, "shop_orders")
    src = tmp_path / "orders"
    orders.write.parquet(str(src / "a"))
    orders.limit(50).write.parquet(str(src / "b"))
    stream = (spark.readStream.schema(orders.schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(str(src)))
    got = SC.monthly_orders_stream(spark, stream, str(tmp_path / "work"))
    ts = F.col("order_purchase_timestamp")
    expected = orders.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        F.count_distinct("order_id").alias("total_orders"))
    assert as_multiset(got.collect()) == as_multiset(expected.select(*got.columns).collect())


def test_latest_review_upsert_takes_later_rows_in_any_order(spark, sf001, tmp_path):
    reviews = read_table(spark, sf001, "order_reviews")
    half = F.pmod(F.xxhash64("review_id"), F.lit(2)) == 0
    once = as_multiset(SC.upsert_latest_reviews(spark, reviews, str(tmp_path / "a")).collect())
    assert sum(once.values()) == reviews.select("order_id").distinct().count()
    SC.upsert_latest_reviews(spark, reviews.filter(half), str(tmp_path / "b"))
    assert as_multiset(SC.upsert_latest_reviews(spark, reviews.filter(~half), str(tmp_path / "b")).collect()) == once
    again = SC.upsert_latest_reviews(spark, reviews.unionByName(reviews), str(tmp_path / "b"))
    assert as_multiset(again.collect()) == once


def test_stream_reads_files_older_than_those_seen(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "rating_lines")
    folder, work = tmp_path / "rating_lines.parquet", str(tmp_path / "work")
    first = F.col("line_no") % 2 == 0
    lines.filter(first).coalesce(1).write.parquet(str(folder))
    SR.running_movie_stats(spark, SR.stream_rating_lines(spark, str(tmp_path)), work)
    seen = set(folder.glob("*.parquet"))
    lines.filter(~first).coalesce(1).write.mode("append").parquet(str(folder))
    for new in set(folder.glob("*.parquet")) - seen:
        month_ago = new.stat().st_mtime - 30 * 86400
        os.utime(new, (month_ago, month_ago))
    got = SR.running_movie_stats(spark, SR.stream_rating_lines(spark, str(tmp_path)), work)
    assert got.agg(F.sum("n_ratings")).first()[0] == R.valid_ratings(lines).count()


def test_shard_merge_goes_on_after_a_half_written_ledger_entry(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "rating_lines").filter("line_no < 500")
    os.makedirs(tmp_path / "b" / "ledger" / "v=000001" / "_temporary")
    expected = SR.merge_shards(spark, lines, str(tmp_path / "a"))
    assert as_multiset(SR.merge_shards(spark, lines, str(tmp_path / "b")).collect()) == as_multiset(expected.collect())


def test_word_count_stream_equals_token_table(spark, sf001, tmp_path):
    reviews, stop = read_table(spark, sf001, "hotel_reviews"), read_table(spark, sf001, "stopwords")
    got = ST.word_counts_stream(spark, table_stream(spark, sf001, "hotel_reviews"), stop, str(tmp_path / "w"))
    expected = review_token_table(reviews, stop).groupBy("word").agg(F.count(F.lit(1)).alias("freq"))
    assert as_multiset(got.collect()) == as_multiset(expected.collect())


@pytest.mark.parametrize("first", ["hotel_reviews", "review_posts"])
def test_aspect_windows_in_any_order_of_arrival(spark, sf001, tmp_path, first):
    """One stream arrives a whole run before the other, whose rows come in two runs."""
    names = ["hotel_reviews", "review_posts"]
    tables = {name: read_table(spark, sf001, name) for name in names}
    second = names[1 - names.index(first)]
    half = F.col("id") % 2 == 0

    def arrive(name, rows):
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / f"{name}.parquet"))

    def run():
        return ST.aspect_windows_stream(spark, *[table_stream(spark, str(tmp_path), n) for n in names], str(tmp_path / "work"))

    arrive(first, tables[first])
    arrive(second, tables[second].limit(0))
    assert run().count() == 0
    arrive(second, tables[second].where(half))
    run()
    arrive(second, tables[second].where(~half))
    run()
    expected = duck_for(sf001).execute(REFERENCE_SQL["aspect_sentiment_stream_windows"]).fetchall()
    assert as_multiset(run().collect()) == as_multiset(expected)
