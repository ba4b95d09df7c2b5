"""Word and label counts over labelled hotel-review annotations.

A row of ``hotel_reviews`` is one annotation (id, review, category, aspect, sentiment); one
review text can carry several. Each analysis de-duplicates at its own grain before
tokenizing, because sharing one token table would count the same text several times:

* token table: whole rows;
* word counts over reviews: (id, review);
* words per category and sentiment: (id, review, category, sentiment);
* words per category: (id, review, category); words per aspect: (id, review, aspect);
* label counts: no de-duplication.

Stop words are removed with a broadcast anti join (the list is checked to be small).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import tokens
from tessera.operators.joins import remove_listed
from tessera.operators.ranking import top_k_per_group
from tessera.operators.scans import stack_columns

SENTIMENTS = ("negative", "positive")


def clean_word_list(words: DataFrame) -> DataFrame:
    """Remove every carriage return, drop entries that are then empty, and de-duplicate.

    No trimming or case change: an entry with a leading space or capitals stays as it is.
    """
    cleaned = words.select(F.regexp_replace(F.col("word"), "\r", "").alias("word"))
    return cleaned.filter(F.col("word").isNotNull() & (F.col("word") != "")).distinct()


def explode_tokens(df: DataFrame, text_col: str = "review", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token occurrence of ``text_col``, keeping the ``keep`` columns; NULL text gives none."""
    return df.select(*keep, F.explode(tokens(text_col)).alias("word"))


def non_stop_tokens(df: DataFrame, stopwords: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per token of ``review`` that is not on the stop list, keeping ``keep``."""
    return remove_listed(explode_tokens(df, "review", keep), clean_word_list(stopwords), "word")


def review_token_table(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """One row per non-stop token occurrence of each distinct annotation row (a multiset)."""
    distinct_rows = reviews.select("id", "review", "category", "aspect", "sentiment").distinct()
    toks = non_stop_tokens(distinct_rows, stopwords, ["id", "category", "aspect", "sentiment"])
    return toks.select("id", "word", "category", "aspect", "sentiment")


def word_counts(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Occurrences of each non-stop word over distinct (id, review) pairs."""
    texts = reviews.select("id", "review").distinct()
    return non_stop_tokens(texts, stopwords, []).groupBy("word").agg(F.count(F.lit(1)).alias("freq"))


def frequent_words(reviews: DataFrame, stopwords: DataFrame, threshold: int = 500) -> DataFrame:
    """Words occurring strictly more than ``threshold`` times over distinct (id, review)."""
    return word_counts(reviews, stopwords).filter(F.col("freq") > threshold)


def review_word_stats(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Per word: total occurrences and number of distinct review ids using it.

    Occurrences are first counted per (id, word), so the distinct-id count needs no extra
    distinct aggregation: it is the number of (id, word) groups.
    """
    texts = reviews.select("id", "review").distinct()
    per_doc = (non_stop_tokens(texts, stopwords, ["id"]).groupBy("id", "word")
               .agg(F.count(F.lit(1)).alias("_n")))
    return per_doc.groupBy("word").agg(F.sum("_n").alias("freq"), F.count(F.lit(1)).alias("n_reviews"))


def _top_words(grain: DataFrame, stopwords: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    counts = (non_stop_tokens(grain, stopwords, keys).groupBy(*keys, "word")
              .agg(F.count(F.lit(1)).alias("freq")))
    return top_k_per_group(counts, keys, [F.desc("freq"), F.asc("word")], k)


def category_sentiment_top_words(reviews: DataFrame, stopwords: DataFrame, k: int = 5,
                                 sentiments: Sequence[str] = SENTIMENTS) -> DataFrame:
    """The ``k`` commonest non-stop words per (category, sentiment), for the listed sentiments."""
    grain = (reviews.filter(F.col("sentiment").isin(*sentiments) & F.col("category").isNotNull())
             .select("id", "review", "category", "sentiment").distinct())
    return _top_words(grain, stopwords, ["category", "sentiment"], k).select("category", "sentiment", "word", "freq")


def category_top_words(reviews: DataFrame, stopwords: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` commonest non-stop words per category, over all sentiments."""
    grain = reviews.filter(F.col("category").isNotNull()).select("id", "review", "category").distinct()
    return _top_words(grain, stopwords, ["category"], k).select("category", "word", "freq")


def aspect_top_words(reviews: DataFrame, stopwords: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` commonest non-stop words per aspect."""
    grain = reviews.filter(F.col("aspect").isNotNull()).select("id", "review", "aspect").distinct()
    return _top_words(grain, stopwords, ["aspect"], k).select("aspect", "word", "freq")


def label_counts(reviews: DataFrame, label: str) -> DataFrame:
    """Annotation rows per value of ``label`` (NULL is one group), repeated rows included."""
    return reviews.groupBy(label).agg(F.count(F.lit(1)).alias("total_comments"))


def category_sentiment_counts(reviews: DataFrame) -> DataFrame:
    """Positive, negative and all rows per category, side by side."""
    s = F.col("sentiment")
    return reviews.groupBy("category").agg(
        F.count(F.when(s == "positive", 1)).alias("n_positive"),
        F.count(F.when(s == "negative", 1)).alias("n_negative"),
        F.count(F.lit(1)).alias("n_rows"))


def aspect_sentiment_counts(reviews: DataFrame, sentiments: Sequence[str] = SENTIMENTS) -> DataFrame:
    """Rows per (sentiment, aspect) for the listed sentiments, with ``is_top`` flagging each sentiment's largest.

    Ties go to the smaller aspect name and a NULL aspect loses every tie. The flag is a
    rank within a sentiment over the already aggregated (small) table.
    """
    from pyspark.sql import Window
    counts = (reviews.filter(F.col("sentiment").isin(*sentiments))
              .groupBy("sentiment", "aspect").agg(F.count(F.lit(1)).alias("total")))
    w = Window.partitionBy("sentiment").orderBy(F.desc("total"), F.asc_nulls_last("aspect"))
    return counts.withColumn("is_top", F.row_number().over(w) == 1)


def top_aspect_by_sentiment(reviews: DataFrame, sentiments: Sequence[str] = SENTIMENTS) -> DataFrame:
    """The most praised and the most criticised aspect by raw annotation count."""
    return (aspect_sentiment_counts(reviews, sentiments).filter("is_top")
            .select("sentiment", "aspect", "total"))


def review_word_label_report(reviews: DataFrame, stopwords: DataFrame, threshold: int = 500) -> DataFrame:
    """Frequent words, category counts and aspect counts stacked as (report, name, total)."""
    words = frequent_words(reviews, stopwords, threshold).select(
        F.lit("frequent_word").alias("report"), F.col("word").alias("name"), F.col("freq").alias("total"))
    cats = label_counts(reviews, "category").select(
        F.lit("category").alias("report"), F.col("category").alias("name"), F.col("total_comments").alias("total"))
    aspects = label_counts(reviews, "aspect").select(
        F.lit("aspect").alias("report"), F.col("aspect").alias("name"), F.col("total_comments").alias("total"))
    return words.unionByName(cats).unionByName(aspects)


def annotation_checks(reviews: DataFrame, is_nfc: Column | None = None) -> DataFrame:
    """Counts of dirty annotation rows: repeats, NULL fields, other sentiments, decomposed text.

    Rows are grouped once by their full content; every check depends only on the content,
    so each is a weighted sum over the groups, and the repeat count is the group size minus
    one. ``is_nfc`` tells whether ``review`` is in NFC form; the default is a vectorized
    pandas function, since Spark has no built-in Unicode normalization.
    """
    from tessera.functions.unicode import is_nfc as nfc_check
    groups = (reviews.groupBy("id", "review", "category", "aspect", "sentiment")
              .agg(F.count(F.lit(1)).alias("_n")))
    nfc = is_nfc if is_nfc is not None else nfc_check(F.col("review"))
    n = F.col("_n")
    s = F.col("sentiment")

    def weighted(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, n).otherwise(0)), F.lit(0)).cast("bigint")

    totals = groups.agg(
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint").alias("repeated_row"),
        weighted(F.col("review").isNull()).alias("null_review"),
        weighted(F.col("category").isNull()).alias("null_category"),
        weighted(F.col("aspect").isNull()).alias("null_aspect"),
        weighted(s.isNull() | ~s.isin(*SENTIMENTS)).alias("other_sentiment"),
        weighted(F.col("review").isNotNull() & ~nfc).alias("decomposed_text"))
    names = ["repeated_row", "null_review", "null_category", "null_aspect", "other_sentiment", "decomposed_text"]
    return stack_columns(totals, names, "check_name", "n_rows")


def sentiment_lexicon(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """How strongly each non-stop word points to praise (above 0) or complaint (below 0).

    ``polarity`` is the log odds of the shares of positive and negative texts that hold the word, each with one
    text more that does and one that doesn't. A review with annotations of both sentiments counts as one text of each.
    """
    texts = reviews.where(F.col("review").isNotNull() & F.col("sentiment").isin(*SENTIMENTS)).select("id", "review", "sentiment").distinct()
    words = texts.select("sentiment", F.explode(F.array_distinct(tokens("review"))).alias("word"))
    kept = remove_listed(words, clean_word_list(stopwords), "word")

    def of(sentiment: str) -> Column:
        return F.count(F.when(F.col("sentiment") == sentiment, 1))

    counts = kept.groupBy("word").agg(of("positive").alias("n_positive"), of("negative").alias("n_negative"))
    positive, negative = (texts.agg(of(s)).scalar() for s in ("positive", "negative"))
    odds = (F.col("n_positive") + 1) / (positive + 2) / ((F.col("n_negative") + 1) / (negative + 2))
    return counts.withColumn("polarity", F.log(odds))


def category_sentiment_by_month(reviews: DataFrame, posts: DataFrame) -> DataFrame:
    """Positive annotations, all annotations and the share of positive ones, per category and month of posting.

    Annotations of reviews without a posting time have NULL for year and month.
    """
    rows = reviews.select("id", "category", "sentiment").join(posts.select("id", "posted_at"), "id", "left")
    counts = rows.groupBy("category", F.year("posted_at").alias("year"), F.month("posted_at").alias("month")).agg(
        F.count(F.when(F.col("sentiment") == "positive", 1)).alias("n_positive"), F.count("*").alias("n_rows"))
    return counts.withColumn("positive_share", F.col("n_positive") / F.col("n_rows"))
