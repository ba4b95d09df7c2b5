"""Rating jobs: raw rating shards, the movie catalogue, raters and occupations."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import ratings as R
from tessera.session import checkpointed
from tessera.sources.sinks import sink_delimited, sink_report_text
from tessera.sources.tables import read_table


def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.valid_ratings(read_table(spark, base_dir, "rating_lines"))


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def rating_line_parse(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed ratings of every well-formed raw line, all shards read as one input."""
    out = _valid(spark, base_dir)
    if out_dir:
        out.write.parquet(os.path.join(out_dir, "rating_line_parse"))
    return out


def rating_line_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw lines that do not parse, with the first reason; written to a quarantine folder."""
    out = R.rejected_rating_lines(_t(spark, base_dir, "rating_lines"))
    if out_dir:
        out.write.parquet(os.path.join(out_dir, "quarantine"))
    return out


def movie_tags(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The catalogue as one row per movie and genre tag, titles kept whole."""
    return R.movie_tags(_t(spark, base_dir, "movies"))


def movie_rating_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-movie mean and count with report lines; the files end with the best-movie sentence."""
    ratings, movies = _valid(spark, base_dir), _t(spark, base_dir, "movies")
    out = R.movie_rating_report(ratings, movies)
    if out_dir:
        sentence = R.best_movie_sentence(R.best_rated_movie(ratings, movies))
        lines = out.select(F.lit(0).alias("_part"), "movie_id", "line").unionByName(
            sentence.select(F.lit(1).alias("_part"), F.lit(None).cast("string").alias("movie_id"), "line"))
        sink_report_text(lines, os.path.join(out_dir, "movie_rating_report"), order=["_part", "movie_id"])
    return out


def best_rated_movie(spark: SparkSession, base_dir: str, out_dir: str | None = None, min_count: int = 5
                     ) -> DataFrame:
    """The single best movie by mean rating among movies with enough ratings."""
    return R.best_rated_movie(_valid(spark, base_dir), _t(spark, base_dir, "movies"), min_count)


def genre_rating_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean and count per genre tag with report lines, ordered by tag; written as text."""
    out = R.genre_rating_report(_valid(spark, base_dir), _t(spark, base_dir, "movies"))
    if out_dir:
        sink_report_text(out, os.path.join(out_dir, "genre_rating_report"), order=["tag"])
    return out


def movie_gender_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Male and female means side by side per movie (0.0 when empty), with report lines."""
    out = R.movie_gender_report(_valid(spark, base_dir), _t(spark, base_dir, "raters"), _t(spark, base_dir, "movies"))
    if out_dir:
        sink_report_text(out, os.path.join(out_dir, "movie_gender_report"), order=["movie_id"])
    return out


def movie_age_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Means in four age bands side by side per movie ('NA' when empty), with report lines."""
    out = R.movie_age_report(_valid(spark, base_dir), _t(spark, base_dir, "raters"), _t(spark, base_dir, "movies"))
    if out_dir:
        sink_report_text(out, os.path.join(out_dir, "movie_age_report"), order=["movie_id"])
    return out


def popular_movie_ranking(spark: SparkSession, base_dir: str, out_dir: str | None = None, min_count: int = 50
                          ) -> DataFrame:
    """Catalogued movies with enough ratings, by mean descending."""
    out = R.popular_movie_ranking(_valid(spark, base_dir), _t(spark, base_dir, "movies"), min_count)
    if out_dir:
        sink_delimited(out, os.path.join(out_dir, "popular_movie_ranking"))
    return out


def genre_rating_ranking(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Genre tags by mean rating descending, each rating counted once per tag."""
    out = R.genre_rating_ranking(_valid(spark, base_dir), _t(spark, base_dir, "movies"))
    if out_dir:
        sink_delimited(out, os.path.join(out_dir, "genre_rating_ranking"))
    return out


def movie_gender_means(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean rating per movie and observed rater gender (long form)."""
    out = R.movie_gender_means(_valid(spark, base_dir), _t(spark, base_dir, "raters"))
    if out_dir:
        sink_delimited(out, os.path.join(out_dir, "movie_gender_means"))
    return out


def movie_age_group_means(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean rating per movie and five-band age group (long form)."""
    out = R.movie_age_group_means(_valid(spark, base_dir), _t(spark, base_dir, "raters"))
    if out_dir:
        sink_delimited(out, os.path.join(out_dir, "movie_age_group_means"))
    return out


def occupation_rating_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean rating and count per rater occupation name."""
    out = R.occupation_rating_stats(_valid(spark, base_dir), _t(spark, base_dir, "raters"),
                                    _t(spark, base_dir, "occupations"))
    if out_dir:
        sink_delimited(out, os.path.join(out_dir, "occupation_rating_report"))
    return out


def yearly_rating_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean rating and count per UTC calendar year."""
    out = R.yearly_rating_stats(_valid(spark, base_dir))
    if out_dir:
        sink_delimited(out, os.path.join(out_dir, "yearly_rating_report"))
    return out


def movie_rating_profile(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One wide row per rated movie: counts, mean, distinct raters, gender means, years."""
    return R.movie_rating_profile(_valid(spark, base_dir), _t(spark, base_dir, "raters"), _t(spark, base_dir, "movies"))


def genre_year_trend(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean rating and count per genre tag and UTC year."""
    return R.genre_year_trend(_valid(spark, base_dir), _t(spark, base_dir, "movies"))


def occupation_genre_means(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean rating and count per occupation and genre tag."""
    return R.occupation_genre_means(_valid(spark, base_dir), _t(spark, base_dir, "raters"),
                                    _t(spark, base_dir, "occupations"), _t(spark, base_dir, "movies"))


def demographic_genre_means(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean rating and count per gender, five-band age group and genre tag."""
    return R.demographic_genre_means(_valid(spark, base_dir), _t(spark, base_dir, "raters"),
                                     _t(spark, base_dir, "movies"))


def rater_activity(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per user: ratings, distinct movies, mean, first and last rating time."""
    return R.rater_activity(_valid(spark, base_dir))


def movie_rating_histogram(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number of ratings per movie and rating value."""
    return R.movie_rating_histogram(_valid(spark, base_dir))


def rater_sessions(spark: SparkSession, base_dir: str, out_dir: str | None = None, gap: int = 1800) -> DataFrame:
    """Rating sessions per user: runs of ratings no more than ``gap`` seconds apart."""
    return R.rater_sessions(_valid(spark, base_dir), gap)


def late_rating_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines more than a week behind the latest time already seen in their shard."""
    return R.late_rating_lines(_valid(spark, base_dir))


def similar_movies(spark: SparkSession, base_dir: str, out_dir: str | None = None, k: int = 10,
                   min_common: int = 5) -> DataFrame:
    """The ten most similar movies per movie by cosine similarity over common raters."""
    from tessera.plans.similarity import similar_movies as similar
    return similar(_valid(spark, base_dir), k, min_common)


def duplicate_rating_groups(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid ratings that appear on more than one line, with how many lines and shards carry them."""
    return R.duplicate_rating_groups(_valid(spark, base_dir))


def movie_recommendations(spark: SparkSession, base_dir: str, out_dir: str | None = None, k: int = 10, min_liked: float = 4.0
                          ) -> DataFrame:
    """For each user, the unrated movies most similar to those they liked."""
    from tessera.plans.similarity import recommend_movies
    similar = checkpointed(similar_movies(spark, base_dir))
    return recommend_movies(_valid(spark, base_dir), similar, _t(spark, base_dir, "movies"), k, min_liked)
