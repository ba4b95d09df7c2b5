"""Hand-made rows for the tricky semantics: parsing, bands, ties, rounding, NULLs, fan-out, time.

Every row here is made up for the tests, including the deliberately malformed rating lines.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tessera.functions.bands import age_band_five, age_band_four
from tessera.functions.format import two_decimals, two_decimals_or_na
from tessera.functions.numeric import half_up_ratio, whole_part_score
from tessera.functions.text import tokens
from tessera.functions.time import epoch_utc_year, parse_minute_timestamp
from tessera.plans import commerce as C
from tessera.plans import ratings as R
from tessera.plans import text as T
from tessera.plans.customers import cohort_retention
from tessera.sources.tables import read_table

LINES = "shard string, line_no bigint, line string"
MOVIES = "movie_id string, title string, genres string"
RATERS = "user_id string, gender string, age int, occupation string, zip string"


def lines_df(spark, texts):
    return spark.createDataFrame([("s1", i + 1, t) for i, t in enumerate(texts)], LINES)


def test_rating_lines_dirty(spark):
    # Made-up, deliberately malformed lines: header, blank, short, bad number, both separators.
    raw = lines_df(spark, ["UserID,MovieID,Rating,Timestamp", "   ", "1,2", "1,2,x,0", "1::2::4.0::0",
                           "1, 2, 3.0, 0", " 3 ,\t4,\t4.5\r,7 \r", ",5,4,1", "7,8,4,2020-01-01", "userid::a::b::c"])
    got = {r["line_no"]: r["reason"] for r in R.classify_rating_lines(raw).collect()}
    assert got == {1: "header", 2: "blank", 3: "short", 4: "bad_rating", 5: None, 6: None, 7: None,
                   8: "missing_id", 9: "bad_timestamp", 10: "header"}
    valid = R.valid_ratings(raw).filter(F.col("user_id") == "1")
    assert valid.agg(F.avg("rating")).first()[0] == 3.5
    row = R.valid_ratings(raw).filter(F.col("line_no") == 7).first()
    assert (row["user_id"], row["movie_id"], row["rating"], row["epoch_s"]) == ("3", "4", 4.5, 7)
    # Every line lands in exactly one of the two outputs.
    assert R.valid_ratings(raw).count() + R.rejected_rating_lines(raw).count() == 10


def test_titles_keep_commas_and_tags_are_cleaned(spark):
    movies = spark.createDataFrame([("9", "  Red, White (2001) ", "Drama | drama|(no genres listed)||"),
                                    ("10", "Empty (1990)", "")], MOVIES)
    rows = sorted((r["movie_id"], r["title"], r["tag"]) for r in R.movie_tags(movies).collect())
    assert rows == [("9", "Red, White (2001)", "(no genres listed)"), ("9", "Red, White (2001)", "Drama"),
                    ("9", "Red, White (2001)", "drama")]


def _ratings(spark, rows):
    return spark.createDataFrame([("s", i, u, m, float(r), e) for i, (u, m, r, e) in enumerate(rows)],
                                 "shard string, line_no bigint, user_id string, movie_id string, rating double, "
                                 "epoch_s bigint")


def test_tag_mean_weighs_each_rating(spark):
    movies = spark.createDataFrame([("A", "a", "T"), ("B", "b", "T")], MOVIES)
    ratings = _ratings(spark, [("u", "A", 5, 0), ("u", "A", 5, 0), ("v", "A", 5, 0), ("u", "B", 1, 0),
                               ("u", "Z", 2, 0)])
    row = R.genre_rating_stats(ratings, movies).first()
    assert (row["tag"], row["avg_rating"], row["n_ratings"]) == ("T", 4.0, 4)


def test_orphan_movie_and_shared_titles(spark):
    movies = spark.createDataFrame([("1", "Same", "T"), ("2", "Same", "T")], MOVIES)
    ratings = _ratings(spark, [("u", "1", 4, 0), ("u", "2", 2, 0), ("u", "3", 3, 0)])
    stats = {r["movie_id"]: r["title"] for r in R.movie_rating_stats(ratings, movies).collect()}
    assert stats == {"1": "Same", "2": "Same", "3": "Unknown Movie"}
    popular = {r["movie_id"] for r in R.popular_movie_ranking(ratings, movies, min_count=1).collect()}
    assert popular == {"1", "2"}


def test_gender_fill_and_omission(spark):
    raters = spark.createDataFrame([("m1", " m ", 30, "1", None), ("x1", "X", 30, "1", None)], RATERS)
    movies = spark.createDataFrame([("1", "One", "T"), ("2", "Two", "T")], MOVIES)
    ratings = _ratings(spark, [("m1", "1", 4, 0), ("x1", "2", 3, 0)])
    wide = R.movie_gender_report(ratings, raters, movies).collect()
    assert [(r["movie_id"], r["male_avg"], r["female_avg"], r["line"]) for r in wide] == [
        ("1", 4.0, 0.0, "One Male: 4.00, Female: 0.00")]


def test_profile_of_repeated_and_unlisted_raters(spark):
    rows = [("u1", "m", 4.0, 0), ("u1", "m", 2.0, 86400 * 400), ("u2", "m", 5.0, -1), ("u3", "m", 1.0, 5), (None, "m", 3.0, 5), ("u3", "x", 2.5, 5)]
    ratings = spark.createDataFrame(rows, "user_id string, movie_id string, rating double, epoch_s long")
    raters = spark.createDataFrame([("u1", " m "), ("u1", "F"), ("u2", "f"), ("u3", None), (None, "M")], "user_id string, gender string")
    movies = spark.createDataFrame([("m", " One ")], "movie_id string, title string")
    found = {tuple(r) for r in R.movie_rating_profile(ratings, raters, movies).collect()}
    assert found == {("m", "One", 7, 3.0, 3, 3.0, 11 / 3, 1969, 1971), ("x", "Unknown Movie", 1, 2.5, 1, None, None, 1970, 1970)}


def test_age_bands(spark):
    df = spark.createDataFrame([(a,) for a in [18, 19, 35, 36, 50, 51, None]], "age int")
    assert [r[0] for r in df.select(age_band_four("age")).collect()] == [
        "0-18", "18-35", "18-35", "35-50", "35-50", "50+", None]
    df5 = spark.createDataFrame([(a,) for a in [17, 18, 24, 25, 44, 45]], "age int")
    assert [r[0] for r in df5.select(age_band_five("age")).collect()] == [
        "<18", "18-24", "18-24", "25-34", "35-44", "45+"]


def test_best_movie_tie_goes_to_smaller_text_id(spark):
    movies = spark.createDataFrame([("9", "Nine", "T"), ("10", "Ten", "T"), ("11", "Eleven", "T")], MOVIES)
    rows = [(f"u{i}", "9", 4, 0) for i in range(5)] + [(f"u{i}", "10", 4, 0) for i in range(5)] + \
           [(f"u{i}", "11", 5, 0) for i in range(4)]
    best = R.best_rated_movie(_ratings(spark, rows), movies, min_count=5).collect()
    assert [(b["movie_id"], b["title"], b["avg_rating"]) for b in best] == [("10", "Ten", 4.0)]
    assert R.best_rated_movie(_ratings(spark, rows), movies, min_count=50).count() == 0


def test_seller_ranks_share_and_leave_gaps(spark):
    lines = spark.createDataFrame(
        [("o1", 1, "p", "s1", None, 10.0, 0.0), ("o2", 1, "p", "s2", None, 10.0, 0.0),
         ("o3", 1, "p", "s3", None, 5.0, 0.0), ("o4", 1, "p", "s4", None, None, 1.0),
         ("o1", 1, "p", "s1", None, 10.0, 0.0)],
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price double, freight_value double")
    got = [(r["seller_id"], r["total_revenue"], r["seller_rank"]) for r in C.seller_ranking(lines).collect()]
    assert got == [("s1", 10.0, 1), ("s2", 10.0, 1), ("s3", 5.0, 3), ("s4", None, 4)]


def test_report_number_format(spark):
    df = spark.createDataFrame([(4.125,), (None,), (1.005,)], "v double")
    assert [r[0] for r in df.select(two_decimals_or_na(F.col("v"))).collect()] == ["4.13", "NA", "1.01"]
    assert df.select(two_decimals(F.col("v"))).first()[0] == "4.13"


def test_token_rules(spark):
    df = spark.createDataFrame([("Phòng SẠCH, wi-fi_5G ok",), ("Phòng",), (None,)], "t string")
    got = [r[0] for r in df.select(tokens("t")).collect()]
    assert got == [["phòng", "sạch", "wi", "fi", "5g", "ok"], ["pho", "ng"], None]


def test_text_grains(spark):
    reviews = spark.createDataFrame(
        [(1, "Sạch", "ROOMS", "A1", "positive"), (1, "Sạch", "ROOMS", "A2", "positive"),
         (1, "Sạch", "ROOMS", "A2", "positive")],
        "id bigint, review string, category string, aspect string, sentiment string")
    stop = spark.createDataFrame([("the",)], "word string")
    assert T.review_token_table(reviews, stop).count() == 2
    assert T.word_counts(reviews, stop).first()["freq"] == 1
    assert T.label_counts(reviews, "category").first()["total_comments"] == 3


def test_frequency_threshold_is_strict(spark):
    reviews = spark.createDataFrame([(1, " ".join(["alpha"] * 500 + ["beta"] * 501), "C", "A", "positive")],
                                    "id bigint, review string, category string, aspect string, sentiment string")
    stop = spark.createDataFrame([("zzz",)], "word string")
    assert [r["word"] for r in T.frequent_words(reviews, stop, 500).collect()] == ["beta"]


def test_stop_list_cleaning(spark):
    # A made-up stop list with the dirty forms the source can hold.
    raw = spark.createDataFrame([("và\r",), ("và",), ("",), ("\r",), (" có",), ("CHẮP",)], "word string")
    assert sorted(r[0] for r in T.clean_word_list(raw).collect()) == [" có", "CHẮP", "và"]


def test_score_text(spark):
    df = spark.createDataFrame([(s,) for s in ["4.5", "5.9", "0.5", "9", "n/a", None, " 5", "3 ", "4.0", "-1",
                                               "five", "", "+2"]], "s string")
    assert [r[0] for r in df.select(whole_part_score("s")).collect()] == [
        4, 5, None, None, None, None, 5, 3, 4, None, None, None, 2]


def test_null_is_one_entity(spark):
    orders = spark.createDataFrame([("o1",)], "order_id string")
    customers = spark.createDataFrame([("a",), ("a",), (None,)], "customer_trx_id string")
    lines = spark.createDataFrame([("s",)], "seller_id string")
    got = {r["metric"]: r["value"] for r in C.entity_counts(orders, customers, lines).collect()}
    assert got == {"orders": 1, "customers": 2, "sellers": 1}


def test_half_up_ratio_is_exact(spark):
    df = spark.createDataFrame([(201, 2), (2, 3), (0, 0), (100500, 1000)], "n long, d long")
    assert [r[0] for r in df.select(half_up_ratio(F.col("n"), F.col("d"))).collect()] == [100.5, 0.67, None, 100.5]
    df2 = spark.createDataFrame([(201, 200)], "n long, d long")
    assert df2.select(half_up_ratio(F.col("n"), F.col("d"))).first()[0] == 1.01


ORDERS = ("order_id string, customer_trx_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
          "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
          "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
LINES_SCHEMA = ("order_id string, order_item_id int, product_id string, seller_id string, "
                "shipping_limit_date timestamp_ntz, price double, freight_value double")
REVIEWS = ("review_id string, order_id string, review_score string, review_comment_title string, "
           "review_comment_message string, review_creation_date string, review_answer_timestamp timestamp_ntz")


def _ts(day, hour=0, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)


def test_review_fan_out_and_units_once(spark):
    lines = spark.createDataFrame([("o1", 1, "p1", "s", None, 1.0, 0.0)], LINES_SCHEMA)
    reviews = spark.createDataFrame([("r1", "o1", "2", None, None, None, None), ("r2", "o1", "4", None, None, None, None),
                                     ("r3", "o1", "n/a", None, None, None, None)], REVIEWS)
    products = spark.createDataFrame([("p1", "Toys")], "product_id string, product_category_name string")
    row = C.product_sales_reviews(lines, reviews, products).first()
    assert (row["quantity_sold"], row["avg_score"], row["category"]) == (2, 3.0, "Toys")
    once = C.product_sales_reviews(lines, reviews, products, count_units_once=True).first()
    assert (once["quantity_sold"], once["avg_score"]) == (1, 3.0)


def test_segments_rules_and_rounding(spark):
    orders, lines, customers = [], [], []
    plan = {"vip": [200.0] * 5, "freq": [199.99] * 5, "high": [200.0] * 2, "normal": [None], "cents": [1.00, 1.01]}
    n = 0
    for cust, values in plan.items():
        customers.append((cust, cust, "FR"))
        for i, v in enumerate(values):
            n += 1
            orders.append((f"o{n}", cust, "delivered", _ts(1 + i), None, None, None, _ts(20)))
            if v is not None:
                lines.append((f"o{n}", 1, "p", "s", None, v, 0.0))
    o = spark.createDataFrame(orders, ORDERS)
    ln = spark.createDataFrame(lines, LINES_SCHEMA)
    c = spark.createDataFrame(customers, "customer_trx_id string, subscriber_id string, customer_country string")
    got = {r["customer_id"]: r for r in C.customer_segments(o, ln, c).collect()}
    assert {k: got[k]["segment"] for k in ("vip", "freq", "high", "normal")} == {
        "vip": "VIP", "freq": "Frequent", "high": "High_Value", "normal": "Normal"}
    assert got["cents"]["avg_order_value"] == 1.01
    assert got["normal"]["avg_order_value"] is None
    assert (got["vip"]["period_days"], got["vip"]["frequency"]) == (5, 1.0)


def test_epoch_years_are_utc(spark):
    df = spark.createDataFrame([(1577836799,), (1577836800,)], "e long")
    assert [r[0] for r in df.select(epoch_utc_year("e")).collect()] == [2019, 2020]


def test_creation_time_parsing(spark):
    reviews = spark.createDataFrame(
        [("r1", "o", None, None, None, "2024-01-01 10:00", _ts(1, 12, 59)),
         ("r2", "o", None, None, None, "2024-01-01 10:00:30", _ts(1, 9, 0)),
         ("r3", "o", None, None, None, "31/12/2023", _ts(1)), ("r4", "o", None, None, None, None, None),
         ("r5", "o", None, None, None, "2024-02-30 10:00", _ts(1))], REVIEWS)
    got = {r["review_id"]: (r["created_ts"], r["answer_hours"]) for r in C.review_creation_times(reviews).collect()}
    assert got["r1"] == (_ts(1, 10), 2)
    assert got["r2"] == (dt.datetime(2024, 1, 1, 10, 0, 30), -2)
    assert got["r3"] == (None, None) and got["r4"] == (None, None) and got["r5"] == (None, None)


@pytest.mark.parametrize("gap", [1800, 60])
def test_sessions_match_a_plain_scan(spark, gap):
    import random
    rng = random.Random(gap)
    rows = []
    for u in ("a", "b", "c"):
        t = 1_000_000
        for _ in range(60):
            t += rng.choice([0, 5, 30, 1700, 1800, 1801, 5000, 90000])
            rows.append((u, "m", 3.0, t))
    rng.shuffle(rows)
    got = sorted((r["user_id"], r["session_start"], r["session_end"], r["n_ratings"])
                 for r in R.rater_sessions(_ratings(spark, rows), gap, bucket_seconds=3600).collect())
    expected = []
    for u in ("a", "b", "c"):
        times = sorted(t for uu, _, _, t in rows if uu == u)
        start = prev = times[0]
        count = 0
        for t in times:
            if t - prev > gap:
                expected.append((u, start, prev, count))
                start, count = t, 0
            prev, count = t, count + 1
        expected.append((u, start, prev, count))
    conv = [(u, dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s), dt.datetime(1970, 1, 1) + dt.timedelta(seconds=e), n)
            for u, s, e, n in expected]
    assert got == sorted(conv)


def test_late_lines_match_a_plain_scan(spark):
    import random
    rng = random.Random(3)
    rows = []
    for shard in ("x", "y"):
        t = 10_000_000
        for i in range(300):
            t += rng.choice([60, 3600, 86400])
            e = t - rng.choice([0, 0, 0, 700_000, 604_800, 604_801])
            rows.append((shard, i + 1, "u", "m", 1.0, e))
    df = spark.createDataFrame(rows, "shard string, line_no bigint, user_id string, movie_id string, "
                                     "rating double, epoch_s bigint")
    got = sorted((r["shard"], r["line_no"], r["lateness_s"])
                 for r in R.late_rating_lines(df, block_size=7).collect())
    expected = []
    for shard in ("x", "y"):
        seen = None
        for s, n, _, _, _, e in rows:
            if s != shard:
                continue
            if seen is not None and seen - e > 604800:
                expected.append((s, n, seen - e))
            seen = e if seen is None else max(seen, e)
    assert got == sorted(expected)


def test_csv_round_trip_of_awkward_text(spark, tmp_path):
    from tessera.sources.sinks import read_csv_header, sink_csv_header
    # Made-up comment text with commas, quotes, line breaks and outer spaces.
    rows = [("a,b", ' "quoted" ', "line1\nline2", _ts(1, 10, 5), 1.25),
            ("", None, "  ", None, None), ("\\", "x", "", _ts(2), 1e7)]
    df = spark.createDataFrame(rows, "a string, b string, c string, t timestamp_ntz, m double")
    sink_csv_header(df, str(tmp_path / "out"))
    back = read_csv_header(spark, str(tmp_path / "out"), df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_lexicon_counts_a_mixed_review_as_two_texts(spark):
    # Made-up reviews; the second one has both sentiments and a repeated row.
    rows = [(1, "Nice nice room", "ROOM", "x", "positive"), (2, "nice but loud", "ROOM", "x", "positive"),
            (2, "nice but loud", "ROOM", "x", "positive"), (2, "nice but loud", "ROOM", "y", "negative"),
            (3, "!!", "ROOM", "x", "negative"), (4, "room", "ROOM", "x", "neutral"), (5, None, "ROOM", "x", "positive")]
    reviews = spark.createDataFrame(rows, "id bigint, review string, category string, aspect string, sentiment string")
    stop = spark.createDataFrame([("but",)], "word string")
    found = {r["word"]: (r["n_positive"], r["n_negative"], round(r["polarity"], 9)) for r in T.sentiment_lexicon(reviews, stop).collect()}
    assert found == {"nice": (2, 1, round(math.log((3 / 4) / (2 / 4)), 9)), "room": (1, 0, round(math.log((2 / 4) / (1 / 4)), 9)),
                     "loud": (1, 1, 0.0)}


def test_every_cohort_starts_complete(spark, odd):
    rows = cohort_retention(read_table(spark, odd, "shop_orders"), read_table(spark, odd, "customer_list")).collect()
    starts = {(r["cohort_year"], r["cohort_month"]) for r in rows if r["months_since"] == 0 and r["retention"] == 1}
    assert starts == {(r["cohort_year"], r["cohort_month"]) for r in rows}


def test_months_since_the_first_purchase(spark):
    orders = spark.createDataFrame([("a", "2023-01-31 23:59:00"), ("b", "2023-02-01 00:00:00"), ("c", "2024-02-01 00:00:00")],
                                   "customer_trx_id string, t string").selectExpr(
        "customer_trx_id", "cast(t as timestamp_ntz) as order_purchase_timestamp")
    people = spark.createDataFrame([("a", "x"), ("b", "x"), ("b", "x"), ("c", "x"), ("a", "y"), (None, "z")], "customer_trx_id string, subscriber_id string")
    assert sorted(map(tuple, cohort_retention(orders, people).collect())) == [
        (2023, 1, 0, 2, 2, 1.0), (2023, 1, 1, 2, 1, 0.5), (2023, 1, 13, 2, 1, 0.5)]


def test_a_time_followed_by_a_line_break_is_no_time(spark):
    rows = spark.createDataFrame([("2024-01-01 10:00",), ("2024-01-01 10:00\n",), ("2024-01-01 10:00:30",)], "t string")
    assert [r[0] is None for r in rows.select(parse_minute_timestamp("t")).collect()] == [False, True, False]
