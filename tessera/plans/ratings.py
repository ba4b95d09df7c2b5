"""Movie-rating analyses over raw rating lines, the movie catalogue, raters and occupations.

Every analysis starts from the valid rows of the raw lines (:func:`valid_ratings`);
:func:`classify_rating_lines` gives each rejected line its reason for the quarantine. Per-movie work is aggregated *before* joining the
catalogue, so the join sees one row per movie even when a single movie holds a large share
of all ratings; genre work aggregates per movie, joins the (movie, tag) list and
re-aggregates, so a rating weighs once for each tag of its movie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.bands import age_band_five, age_band_four
from tessera.functions.format import two_decimals, two_decimals_or_na
from tessera.functions.numeric import PLAIN_DECIMAL, SIGNED_INTEGER
from tessera.functions.text import strip_ws, upper_code
from tessera.functions.time import epoch_to_ntz, epoch_utc_date, epoch_utc_year
from tessera.operators.joins import bounded_broadcast, join_default_label
from tessera.operators.ranking import argmax_row
from tessera.operators.scans import prefix_max_before

UNKNOWN_MOVIE = "Unknown Movie"
# Header lines name the first field like this (compared without case).
HEADER_FIRST_FIELD = "userid"
# Quarantine reasons, in the order they are tested.
REJECT_REASONS = ("blank", "header", "short", "missing_id", "bad_rating", "bad_timestamp")


# --------------------------------------------------------------------------- parsing

def _split_fields(line):
    """The line split on '::' when it contains it, else on ','; the first four fields trimmed."""
    raw = F.when(line.contains("::"), F.split(line, "::")).otherwise(F.split(line, ","))
    return raw, [strip_ws(F.get(raw, i)) for i in range(4)]


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Split each raw line and attach the typed fields and the reason it is rejected (NULL if valid).

    A line is split on '::' when it contains it, else on ','; fields are trimmed of all
    whitespace. Valid lines have at least four fields, non-empty ids, a plain decimal rating
    and an integer epoch time. Only narrow, code-generated expressions: no shuffle, and no
    lambda functions, which would fall back to interpreted evaluation.
    """
    line = F.col("line")
    raw, f = _split_fields(line)
    epoch = f[3].try_cast("bigint")
    # A whitespace-only line has no separator, so it splits into one field that trims to nothing.
    blank = (F.size(raw) == 1) & (f[0] == "")
    reason = (F.when(blank, F.lit("blank"))
              .when(F.lower(f[0]) == HEADER_FIRST_FIELD, F.lit("header"))
              .when(F.size(raw) < 4, F.lit("short"))
              .when((f[0] == "") | (f[1] == ""), F.lit("missing_id"))
              .when(~f[2].rlike(PLAIN_DECIMAL), F.lit("bad_rating"))
              .when(~f[3].rlike(SIGNED_INTEGER) | epoch.isNull(), F.lit("bad_timestamp")))
    return lines.select("shard", "line_no", "line",
                        f[0].alias("user_id"), f[1].alias("movie_id"),
                        f[2].try_cast("double").alias("rating"), epoch.alias("epoch_s"),
                        reason.alias("reason"))


def valid_ratings(lines: DataFrame) -> DataFrame:
    """Typed ratings of every valid line: shard, line_no, user_id, movie_id, rating, epoch_s.

    The same rules as :func:`classify_rating_lines`, written as one conjunction (no reason
    is needed here), which compiles to a small filter. A header line fails the header test,
    a blank or short line the field count.
    """
    line = F.col("line")
    raw, f = _split_fields(line)
    epoch = f[3].try_cast("bigint")
    ok = ((F.size(raw) >= 4) & (f[0] != "") & (f[1] != "") & (F.lower(f[0]) != HEADER_FIRST_FIELD)
          & f[2].rlike(PLAIN_DECIMAL) & f[3].rlike(SIGNED_INTEGER) & epoch.isNotNull())
    return lines.filter(ok).select("shard", "line_no", f[0].alias("user_id"), f[1].alias("movie_id"),
                                   f[2].try_cast("double").alias("rating"), epoch.alias("epoch_s"))


def rejected_rating_lines(lines: DataFrame) -> DataFrame:
    """Every line that does not parse, unchanged, with the first reason that applies."""
    return (classify_rating_lines(lines).filter(F.col("reason").isNotNull())
            .select("shard", "line_no", "line", "reason"))


# --------------------------------------------------------------------------- catalogue

def catalogue_titles(movies: DataFrame) -> DataFrame:
    """movie_id and its title trimmed of outer whitespace (inner commas kept)."""
    return movies.select("movie_id", strip_ws("title").alias("title"))


def movie_tags(movies: DataFrame) -> DataFrame:
    """One row per distinct (movie_id, tag): genres split on '|', trimmed, empty pieces dropped.

    Case is kept and '(no genres listed)' is an ordinary tag.
    """
    exploded = movies.select("movie_id", strip_ws("title").alias("title"),
                             F.explode(F.split(F.col("genres"), r"\|")).alias("tag"))
    return (exploded.withColumn("tag", strip_ws("tag")).filter(F.col("tag") != "")
            .dropDuplicates(["movie_id", "tag"]))


def _tag_pairs(movies: DataFrame) -> DataFrame:
    return movie_tags(movies).select("movie_id", "tag")


# --------------------------------------------------------------------------- per movie

def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per rated movie: title ('Unknown Movie' if uncatalogued), unrounded mean and count."""
    per_movie = ratings.groupBy("movie_id").agg(F.avg("rating").alias("avg_rating"),
                                                 F.count(F.lit(1)).alias("n_ratings"))
    joined = join_default_label(per_movie, catalogue_titles(movies), "movie_id", "title", UNKNOWN_MOVIE)
    return joined.select("movie_id", "title", "avg_rating", "n_ratings")


def movie_rating_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per-movie stats with the report line 'TITLE AverageRating: 4.13 (TotalRatings: 12)'."""
    stats = movie_rating_stats(ratings, movies)
    line = F.concat(F.col("title"), F.lit(" AverageRating: "), two_decimals(F.col("avg_rating")),
                    F.lit(" (TotalRatings: "), F.col("n_ratings").cast("string"), F.lit(")"))
    return stats.withColumn("line", line)


def best_rated_movie(ratings: DataFrame, movies: DataFrame, min_count: int = 5) -> DataFrame:
    """The movie with the highest mean among those with ``min_count`` ratings and a mean above 0.

    Ties go to the smallest movie_id in text order; no row when none qualifies. The top-1 is
    taken per partition and merged, never sorting the whole table in one task.
    """
    stats = movie_rating_stats(ratings, movies).filter(
        (F.col("n_ratings") >= min_count) & (F.col("avg_rating") > 0))
    best = argmax_row(stats, [F.desc("avg_rating"), F.col("movie_id").cast("string").asc()])
    return best.select("movie_id", "title", "avg_rating")


def best_movie_sentence(best: DataFrame) -> DataFrame:
    """The closing report line naming the best movie and its mean."""
    return best.select(F.concat(F.lit("Best movie: "), F.col("title"), F.lit(" with average rating "),
                                two_decimals(F.col("avg_rating"))).alias("line"))


def popular_movie_ranking(ratings: DataFrame, movies: DataFrame, min_count: int = 50) -> DataFrame:
    """Catalogued movies with at least ``min_count`` ratings, by mean descending."""
    per_movie = (ratings.groupBy("movie_id")
                 .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("n_ratings"))
                 .filter(F.col("n_ratings") >= min_count))
    joined = per_movie.join(catalogue_titles(movies), "movie_id", "inner")
    return (joined.select("movie_id", "title", "avg_rating", "n_ratings")
            .orderBy(F.desc("avg_rating"), F.asc("movie_id")))


def movie_rating_histogram(ratings: DataFrame) -> DataFrame:
    """Number of ratings per (movie_id, rating value)."""
    return ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n_ratings"))


# --------------------------------------------------------------------------- per tag

def _movie_partials(ratings: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum and count of ratings per movie (and extra keys): the combiner before a fan-out join."""
    return ratings.groupBy("movie_id", *extra_keys).agg(F.sum("rating").alias("_sum"),
                                                         F.count(F.lit(1)).alias("_n"))


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per tag: n_ratings = (rating, tag) pairs, avg_rating = their total over that number."""
    partial = _movie_partials(ratings).join(_tag_pairs(movies), "movie_id", "inner")
    return (partial.groupBy("tag")
            .agg((F.sum("_sum") / F.sum("_n")).alias("avg_rating"), F.sum("_n").alias("n_ratings")))


def genre_rating_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per-tag stats with 'TAG Avg:3.50, Count: 12', ordered by tag in code-point order."""
    stats = genre_rating_stats(ratings, movies)
    line = F.concat(F.col("tag"), F.lit(" Avg:"), two_decimals(F.col("avg_rating")),
                    F.lit(", Count: "), F.col("n_ratings").cast("string"))
    return stats.select("tag", "avg_rating", "n_ratings", line.alias("line")).orderBy("tag")


def genre_rating_ranking(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Tags by mean descending, then tag ascending."""
    return (genre_rating_stats(ratings, movies).select("tag", "avg_rating")
            .orderBy(F.desc("avg_rating"), F.asc("tag")))


def genre_year_trend(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean and count per (tag, UTC year of the rating)."""
    partial = (_movie_partials(ratings.withColumn("year", epoch_utc_year("epoch_s")), "year")
               .join(_tag_pairs(movies), "movie_id", "inner"))
    return (partial.groupBy("tag", "year")
            .agg(F.sum("_n").alias("n_ratings"), (F.sum("_sum") / F.sum("_n")).alias("avg_rating")))


# --------------------------------------------------------------------------- raters

def _rater_genders(raters: DataFrame) -> DataFrame:
    return raters.select("user_id", upper_code("gender").alias("gender"))


def movie_gender_wide(ratings: DataFrame, raters: DataFrame, movies: DataFrame, fill: float | None = 0.0
                      ) -> DataFrame:
    """Male and female means side by side per movie; an empty side is ``fill``.

    Only trimmed, upper-cased 'M' and 'F' count; movies with neither have no row.
    """
    counted = (ratings.join(_rater_genders(raters), "user_id", "inner")
               .filter(F.col("gender").isin("M", "F")))
    per_movie = counted.groupBy("movie_id").agg(
        F.avg(F.when(F.col("gender") == "M", F.col("rating"))).alias("male_avg"),
        F.avg(F.when(F.col("gender") == "F", F.col("rating"))).alias("female_avg"))
    if fill is not None:
        per_movie = per_movie.fillna(fill, ["male_avg", "female_avg"])
    joined = join_default_label(per_movie, catalogue_titles(movies), "movie_id", "title", UNKNOWN_MOVIE)
    return joined.select("movie_id", "title", "male_avg", "female_avg")


def movie_gender_report(ratings: DataFrame, raters: DataFrame, movies: DataFrame) -> DataFrame:
    """Male and female means side by side per movie (0.0 when empty), with report lines."""
    wide = movie_gender_wide(ratings, raters, movies, fill=0.0)
    line = F.concat(F.col("title"), F.lit(" Male: "), two_decimals(F.col("male_avg")),
                    F.lit(", Female: "), two_decimals(F.col("female_avg")))
    return wide.withColumn("line", line)


AGE_WIDE_COLUMNS = (("0-18", "avg_0_18"), ("18-35", "avg_18_35"), ("35-50", "avg_35_50"), ("50+", "avg_50_plus"))


def movie_age_wide(ratings: DataFrame, raters: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean per movie in four age bands side by side, NULL for an empty band.

    One pass of conditional averages instead of ``pivot``, which would plan an extra shuffle.
    """
    banded = (raters.filter(F.col("age").isNotNull())
              .select("user_id", age_band_four("age").alias("band")))
    counted = ratings.join(banded, "user_id", "inner")
    per_movie = counted.groupBy("movie_id").agg(
        *[F.avg(F.when(F.col("band") == band, F.col("rating"))).alias(name) for band, name in AGE_WIDE_COLUMNS])
    joined = join_default_label(per_movie, catalogue_titles(movies), "movie_id", "title", UNKNOWN_MOVIE)
    return joined.select("movie_id", "title", *[name for _, name in AGE_WIDE_COLUMNS])


def movie_age_report(ratings: DataFrame, raters: DataFrame, movies: DataFrame) -> DataFrame:
    """Means in four age bands side by side per movie ('NA' when empty), with report lines."""
    wide = movie_age_wide(ratings, raters, movies)
    parts: list[Column] = [F.col("title")]
    for band, name in AGE_WIDE_COLUMNS:
        parts += [F.lit(f" {band}: "), two_decimals_or_na(F.col(name))]
    return wide.withColumn("line", F.concat(*parts))


def movie_gender_means(ratings: DataFrame, raters: DataFrame) -> DataFrame:
    """Mean per (movie, observed gender); empty and NULL genders form the NULL group."""
    genders = _rater_genders(raters).withColumn(
        "gender", F.when(F.col("gender") != "", F.col("gender")))
    return (ratings.join(genders, "user_id", "inner")
            .groupBy("movie_id", "gender").agg(F.avg("rating").alias("avg_rating")))


def movie_age_group_means(ratings: DataFrame, raters: DataFrame) -> DataFrame:
    """Mean per (movie, five-band age group); NULL ages drop out."""
    banded = (raters.filter(F.col("age").isNotNull())
              .select("user_id", age_band_five("age").alias("age_band")))
    return (ratings.join(banded, "user_id", "inner")
            .groupBy("movie_id", "age_band").agg(F.avg("rating").alias("avg_rating")))


def _rater_occupations(raters: DataFrame, occupations: DataFrame) -> DataFrame:
    occ = bounded_broadcast(occupations.select(F.col("occupation_id"), strip_ws("occupation").alias("occupation_name")))
    return (raters.filter(F.col("occupation").isNotNull()).select("user_id", "occupation")
            .join(occ, F.col("occupation") == F.col("occupation_id"), "inner")
            .select("user_id", "occupation_id", "occupation_name"))


def occupation_rating_stats(ratings: DataFrame, raters: DataFrame, occupations: DataFrame) -> DataFrame:
    """Mean and count per occupation reached through the rater; unmatched ratings drop out.

    Ratings are first reduced to (sum, count) per user, so the join to raters sees one row per user.
    """
    per_user = ratings.groupBy("user_id").agg(F.sum("rating").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    joined = per_user.join(_rater_occupations(raters, occupations), "user_id", "inner")
    return (joined.groupBy("occupation_id", "occupation_name")
            .agg((F.sum("_sum") / F.sum("_n")).alias("avg_rating"), F.sum("_n").alias("n_ratings"))
            .select(F.col("occupation_name").alias("occupation"), "avg_rating", "n_ratings"))


def occupation_genre_means(ratings: DataFrame, raters: DataFrame, occupations: DataFrame, movies: DataFrame
                           ) -> DataFrame:
    """Mean and count per (occupation, tag); a rating counts once per tag of its movie."""
    partial = (ratings.join(_rater_occupations(raters, occupations), "user_id", "inner")
               .groupBy("movie_id", "occupation_id", "occupation_name")
               .agg(F.sum("rating").alias("_sum"), F.count(F.lit(1)).alias("_n")))
    joined = partial.join(_tag_pairs(movies), "movie_id", "inner")
    return (joined.groupBy("occupation_id", "occupation_name", "tag")
            .agg(F.sum("_n").alias("n_ratings"), (F.sum("_sum") / F.sum("_n")).alias("avg_rating"))
            .select(F.col("occupation_name").alias("occupation"), "tag", "n_ratings", "avg_rating"))


def demographic_genre_means(ratings: DataFrame, raters: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean and count per (gender M/F, five-band age group, tag)."""
    people = (raters.select("user_id", upper_code("gender").alias("gender"), "age")
              .filter(F.col("gender").isin("M", "F") & F.col("age").isNotNull())
              .select("user_id", "gender", age_band_five("age").alias("age_band")))
    partial = (ratings.join(people, "user_id", "inner")
               .groupBy("movie_id", "gender", "age_band")
               .agg(F.sum("rating").alias("_sum"), F.count(F.lit(1)).alias("_n")))
    joined = partial.join(_tag_pairs(movies), "movie_id", "inner")
    return (joined.groupBy("gender", "age_band", "tag")
            .agg(F.sum("_n").alias("n_ratings"), (F.sum("_sum") / F.sum("_n")).alias("avg_rating")))


# --------------------------------------------------------------------------- time

def yearly_rating_stats(ratings: DataFrame) -> DataFrame:
    """Mean and count per UTC calendar year, ascending."""
    return (ratings.groupBy(epoch_utc_year("epoch_s").alias("year"))
            .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("n_ratings"))
            .orderBy("year"))


def movie_rating_profile(ratings: DataFrame, raters: DataFrame, movies: DataFrame) -> DataFrame:
    """One wide row per rated movie: counts, mean, distinct raters, gender means, first and last year.

    Ratings are summed per movie and rater before they are summed per movie, so raters need no second count. Times are cut
    to years before the first shuffle. A rater listed twice counts twice.
    """
    dated = ratings.select("movie_id", "user_id", "rating", epoch_utc_year("epoch_s").alias("_year"))
    gender = F.col("gender")
    pairs = dated.join(_rater_genders(raters), "user_id", "left").groupBy("movie_id", "user_id").agg(
        F.sum("rating").alias("_sum"), F.count(F.lit(1)).alias("_n"), F.count_if(gender == "M").alias("_male"),
        F.count_if(gender == "F").alias("_female"), F.min("_year").alias("_first"), F.max("_year").alias("_last"))

    def mean(n: str) -> Column:
        """Mean over ``n`` of the ratings of each pair; one rater gave them all, so any part has its share of the sum."""
        return F.sum(F.when(F.col(n) > 0, F.col("_sum") * F.col(n) / F.col("_n"))) / F.sum(n)

    per_movie = pairs.groupBy("movie_id").agg(
        F.sum("_n").alias("n_ratings"), mean("_n").alias("avg_rating"), F.count("user_id").alias("n_raters"),
        mean("_male").alias("male_avg"), mean("_female").alias("female_avg"),
        F.min("_first").alias("first_year"), F.max("_last").alias("last_year"))
    titled = join_default_label(per_movie, catalogue_titles(movies), "movie_id", "title", UNKNOWN_MOVIE)
    return titled.select("movie_id", "title", "n_ratings", "avg_rating", "n_raters", "male_avg", "female_avg",
                         "first_year", "last_year")


def rater_activity(ratings: DataFrame) -> DataFrame:
    """Per user: count, distinct movies, mean and first and last rating time (UTC, zoneless)."""
    per_user = ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("avg_rating"), F.min("epoch_s").alias("_first"), F.max("epoch_s").alias("_last"))
    return per_user.select("user_id", "n_ratings", "n_movies", "avg_rating",
                           epoch_to_ntz("_first").alias("first_ts"), epoch_to_ntz("_last").alias("last_ts"))


LATE_AFTER_SECONDS = 7 * 86400


def late_rating_lines(ratings: DataFrame, late_after: int = LATE_AFTER_SECONDS, block_size: int = 100_000
                      ) -> DataFrame:
    """Valid lines whose time is more than ``late_after`` seconds below the largest earlier time of their shard.

    "Earlier" is by line number within the shard. The running maximum is a two-level scan
    (:func:`prefix_max_before`), so a shard holding most lines is still split across tasks.
    """
    scanned = prefix_max_before(ratings.select("shard", "line_no", "user_id", "movie_id", "epoch_s"),
                                ["shard"], "line_no", "epoch_s", "max_seen_epoch_s", block_size)
    late = scanned.filter(F.col("max_seen_epoch_s") - F.col("epoch_s") > late_after)
    return late.select("shard", "line_no", "user_id", "movie_id", "epoch_s", "max_seen_epoch_s",
                       (F.col("max_seen_epoch_s") - F.col("epoch_s")).alias("lateness_s"))


def daily_rating_stats(ratings: DataFrame) -> DataFrame:
    """Count and mean per UTC day of the rating time."""
    return (ratings.groupBy(epoch_utc_date("epoch_s").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")))


SESSION_GAP_SECONDS = 1800


def rater_sessions(ratings: DataFrame, gap: int = SESSION_GAP_SECONDS, bucket_seconds: int = 86400) -> DataFrame:
    """Sessions per user: maximal runs of ratings each at most ``gap`` seconds after the previous one.

    A window over a whole user would put a very active user in one task. Instead rows are
    cut into (user, time bucket) pieces: the gap before each rating is found inside its
    piece, and for the first rating of a piece from the latest time of the user's previous
    non-empty piece, taken from a small table with one row per piece. Session starts are
    then carried forward the same way, and the output groups by (user, session start).
    """
    order = ["epoch_s", "shard", "line_no"]  # a total order, so every window pass sorts ties alike
    r = ratings.select("user_id", *order).withColumn("_b", F.floor(F.col("epoch_s") / bucket_seconds))
    pieces = r.groupBy("user_id", "_b").agg(F.min("epoch_s").alias("_bmin"), F.max("epoch_s").alias("_bmax"))
    w_piece = Window.partitionBy("user_id").orderBy("_b")
    pieces = pieces.withColumn("_prev_max", F.lag("_bmax").over(w_piece))

    w_in = Window.partitionBy("user_id", "_b").orderBy(*order)
    marked = (r.withColumn("_prev", F.lag("epoch_s").over(w_in))
              .join(pieces.select("user_id", "_b", "_prev_max"), ["user_id", "_b"], "inner")
              .withColumn("_prev", F.coalesce("_prev", "_prev_max"))
              .withColumn("_start", F.when(F.col("_prev").isNull() | (F.col("epoch_s") - F.col("_prev") > gap),
                                           F.col("epoch_s"))))
    w_run = Window.partitionBy("user_id", "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    marked = marked.withColumn("_start_in", F.max("_start").over(w_run))

    last_start = marked.groupBy("user_id", "_b").agg(F.max("_start").alias("_last_start"))
    w_before = w_piece.rowsBetween(Window.unboundedPreceding, -1)
    carried = last_start.select("user_id", "_b", F.max("_last_start").over(w_before).alias("_carry"))
    sessions = (marked.join(carried, ["user_id", "_b"], "inner")
                .withColumn("_sess", F.coalesce("_start_in", "_carry")))
    out = sessions.groupBy("user_id", "_sess").agg(F.min("epoch_s").alias("_s"), F.max("epoch_s").alias("_e"),
                                                    F.count(F.lit(1)).alias("n_ratings"))
    return out.select("user_id", epoch_to_ntz("_s").alias("session_start"), epoch_to_ntz("_e").alias("session_end"),
                      "n_ratings")


def duplicate_rating_groups(ratings: DataFrame) -> DataFrame:
    """Valid ratings repeated exactly (same user, movie, rating and time) on more than one line.

    One row per repeated (user_id, movie_id, rating, epoch_s): n_lines and n_shards. Every
    rating analysis counts such repeats in full, so this audit shows how much of the feed
    they are. A plain partial aggregation; a popular movie is combined map-side.
    """
    keys = ["user_id", "movie_id", "rating", "epoch_s"]
    return (ratings.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("shard").alias("n_shards"))
            .filter(F.col("n_lines") > 1))
