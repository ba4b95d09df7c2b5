"""Reference SQL (DuckDB dialect) stating what each query returns, used to test the Spark plans.

Each statement reads the input tables as views under their own names. The SQL spells out
each result in the plainest way (window functions, DISTINCT, correlated totals) without
regard to scale; the Spark plans compute the same rows with partial aggregation, bounded
broadcasts and split scans.
"""

from __future__ import annotations

# Whitespace trimming and text patterns shared by the statements.
_TRIM = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _trim(x: str) -> str:
    return _TRIM.format(x=x)


# Raw rating lines split, trimmed and classified; `valid` holds the typed ratings.
_RATINGS = f"""
split AS (
  SELECT shard, line_no, line,
         list_transform(CASE WHEN contains(line, '::') THEN string_split(line, '::')
                             ELSE string_split(line, ',') END, lambda x: {_trim('x')}) AS f
  FROM rating_lines),
classified AS (
  SELECT shard, line_no, line, f,
         CASE WHEN {_trim('line')} = '' THEN 'blank'
              WHEN lower(f[1]) = 'userid' THEN 'header'
              WHEN len(f) < 4 THEN 'short'
              WHEN f[1] = '' OR f[2] = '' THEN 'missing_id'
              WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+(\\.[0-9]+)?') THEN 'bad_rating'
              WHEN NOT regexp_full_match(f[4], '[+-]?[0-9]+') OR TRY_CAST(f[4] AS BIGINT) IS NULL
                THEN 'bad_timestamp'
         END AS reason
  FROM split),
valid AS (
  SELECT shard, line_no, f[1] AS user_id, f[2] AS movie_id, TRY_CAST(f[3] AS DOUBLE) AS rating,
         TRY_CAST(f[4] AS BIGINT) AS epoch_s
  FROM classified WHERE reason IS NULL)"""

_TAGS = f"""
pieces AS (SELECT movie_id, {_trim('title')} AS title, unnest(string_split(genres, '|')) AS piece FROM movies),
tags AS (SELECT DISTINCT movie_id, title, {_trim('piece')} AS tag FROM pieces WHERE {_trim('piece')} <> '')"""

_TITLES = f"titles AS (SELECT movie_id, {_trim('title')} AS title FROM movies)"


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip() for p in parts) + "\n"


def _fmt2(x: str) -> str:
    return f"printf('%.2f', round({x}, 2))"


def _na2(x: str) -> str:
    return f"CASE WHEN {x} IS NULL THEN 'NA' ELSE {_fmt2(x)} END"


_YEAR = "CAST(year(make_timestamp(epoch_s * 1000000)) AS INTEGER)"

_FOUR_BANDS = ("CASE WHEN age <= 18 THEN '0-18' WHEN age <= 35 THEN '18-35' "
               "WHEN age <= 50 THEN '35-50' ELSE '50+' END")
_FIVE_BANDS = ("CASE WHEN age <= 17 THEN '<18' WHEN age <= 24 THEN '18-24' WHEN age <= 34 THEN '25-34' "
               "WHEN age <= 44 THEN '35-44' ELSE '45+' END")
_GENDER = f"upper({_trim('gender')})"

RATING_SQL = {
    "rating_line_parse": _with(_RATINGS) + "SELECT shard, line_no, user_id, movie_id, rating, epoch_s FROM valid",
    "rating_line_quarantine": _with(_RATINGS)
    + "SELECT shard, line_no, line, reason FROM classified WHERE reason IS NOT NULL",
    "movie_tags": _with(_TAGS) + "SELECT movie_id, title, tag FROM tags",
    "movie_rating_report": _with(_RATINGS, _TITLES, """
stats AS (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_ratings FROM valid GROUP BY movie_id),
named AS (SELECT s.movie_id, coalesce(t.title, 'Unknown Movie') AS title, avg_rating, n_ratings
          FROM stats s LEFT JOIN titles t ON s.movie_id = t.movie_id)""")
    + f"""SELECT movie_id, title, avg_rating, n_ratings,
       title || ' AverageRating: ' || {_fmt2('avg_rating')} || ' (TotalRatings: ' || n_ratings || ')' AS line
FROM named""",
    "best_rated_movie": _with(_RATINGS, _TITLES, """
stats AS (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_ratings FROM valid GROUP BY movie_id)""")
    + """SELECT s.movie_id, coalesce(t.title, 'Unknown Movie') AS title, s.avg_rating
FROM stats s LEFT JOIN titles t ON s.movie_id = t.movie_id
WHERE s.n_ratings >= 5 AND s.avg_rating > 0
ORDER BY s.avg_rating DESC, s.movie_id LIMIT 1""",
    "genre_rating_report": _with(_RATINGS, _TAGS, """
g AS (SELECT tag, sum(rating) / count(*) AS avg_rating, count(*) AS n_ratings
      FROM valid JOIN tags USING (movie_id) GROUP BY tag)""")
    + f"""SELECT tag, avg_rating, n_ratings, tag || ' Avg:' || {_fmt2('avg_rating')} || ', Count: ' || n_ratings AS line
FROM g ORDER BY tag""",
    "movie_gender_report": _with(_RATINGS, _TITLES, f"""
rg AS (SELECT v.movie_id, v.rating, {_GENDER} AS g FROM valid v JOIN raters r ON v.user_id = r.user_id),
w AS (SELECT movie_id, coalesce(avg(CASE WHEN g = 'M' THEN rating END), 0.0) AS male_avg,
             coalesce(avg(CASE WHEN g = 'F' THEN rating END), 0.0) AS female_avg
      FROM rg WHERE g IN ('M', 'F') GROUP BY movie_id),
named AS (SELECT w.movie_id, coalesce(t.title, 'Unknown Movie') AS title, male_avg, female_avg
          FROM w LEFT JOIN titles t ON w.movie_id = t.movie_id)""")
    + f"""SELECT movie_id, title, male_avg, female_avg,
       title || ' Male: ' || {_fmt2('male_avg')} || ', Female: ' || {_fmt2('female_avg')} AS line FROM named""",
    "movie_age_report": _with(_RATINGS, _TITLES, f"""
rb AS (SELECT v.movie_id, v.rating, {_FOUR_BANDS} AS band FROM valid v JOIN raters r ON v.user_id = r.user_id
       WHERE r.age IS NOT NULL),
w AS (SELECT movie_id, avg(CASE WHEN band = '0-18' THEN rating END) AS avg_0_18,
             avg(CASE WHEN band = '18-35' THEN rating END) AS avg_18_35,
             avg(CASE WHEN band = '35-50' THEN rating END) AS avg_35_50,
             avg(CASE WHEN band = '50+' THEN rating END) AS avg_50_plus
      FROM rb GROUP BY movie_id),
named AS (SELECT w.*, coalesce(t.title, 'Unknown Movie') AS title FROM w LEFT JOIN titles t ON w.movie_id = t.movie_id)""")
    + f"""SELECT movie_id, title, avg_0_18, avg_18_35, avg_35_50, avg_50_plus,
       title || ' 0-18: ' || {_na2('avg_0_18')} || ' 18-35: ' || {_na2('avg_18_35')} || ' 35-50: '
             || {_na2('avg_35_50')} || ' 50+: ' || {_na2('avg_50_plus')} AS line FROM named""",
    "popular_movie_ranking": _with(_RATINGS, _TITLES, """
stats AS (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_ratings FROM valid GROUP BY movie_id)""")
    + """SELECT s.movie_id, t.title, s.avg_rating, s.n_ratings FROM stats s JOIN titles t ON s.movie_id = t.movie_id
WHERE s.n_ratings >= 50 ORDER BY s.avg_rating DESC, s.movie_id""",
    "genre_rating_ranking": _with(_RATINGS, _TAGS)
    + """SELECT tag, sum(rating) / count(*) AS avg_rating FROM valid JOIN tags USING (movie_id)
GROUP BY tag ORDER BY avg_rating DESC, tag""",
    "movie_gender_means": _with(_RATINGS)
    + f"""SELECT v.movie_id, nullif({_GENDER}, '') AS gender, avg(v.rating) AS avg_rating
FROM valid v JOIN raters r ON v.user_id = r.user_id GROUP BY 1, 2""",
    "movie_age_group_means": _with(_RATINGS)
    + f"""SELECT v.movie_id, {_FIVE_BANDS} AS age_band, avg(v.rating) AS avg_rating
FROM valid v JOIN raters r ON v.user_id = r.user_id WHERE r.age IS NOT NULL GROUP BY 1, 2""",
    "occupation_rating_report": _with(_RATINGS)
    + f"""SELECT {_trim('o.occupation')} AS occupation, avg(v.rating) AS avg_rating, count(*) AS n_ratings
FROM valid v JOIN raters r ON v.user_id = r.user_id JOIN occupations o ON r.occupation = o.occupation_id
GROUP BY o.occupation_id, o.occupation""",
    "yearly_rating_report": _with(_RATINGS)
    + f"SELECT {_YEAR} AS year, avg(rating) AS avg_rating, count(*) AS n_ratings FROM valid GROUP BY 1 ORDER BY 1",
    "movie_rating_profile": _with(_RATINGS, _TITLES, f"""
rg AS (SELECT v.*, {_GENDER} AS g FROM valid v LEFT JOIN raters r ON v.user_id = r.user_id),
p AS (SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating, count(DISTINCT user_id) AS n_raters,
             avg(CASE WHEN g = 'M' THEN rating END) AS male_avg, avg(CASE WHEN g = 'F' THEN rating END) AS female_avg,
             CAST(year(make_timestamp(min(epoch_s) * 1000000)) AS INTEGER) AS first_year,
             CAST(year(make_timestamp(max(epoch_s) * 1000000)) AS INTEGER) AS last_year
      FROM rg GROUP BY movie_id)""")
    + """SELECT p.movie_id, coalesce(t.title, 'Unknown Movie') AS title, n_ratings, avg_rating, n_raters,
       male_avg, female_avg, first_year, last_year FROM p LEFT JOIN titles t ON p.movie_id = t.movie_id""",
    "genre_year_trend": _with(_RATINGS, _TAGS)
    + f"""SELECT tag, {_YEAR} AS year, count(*) AS n_ratings, sum(rating) / count(*) AS avg_rating
FROM valid JOIN tags USING (movie_id) GROUP BY 1, 2""",
    "occupation_genre_means": _with(_RATINGS, _TAGS)
    + f"""SELECT {_trim('o.occupation')} AS occupation, t.tag, count(*) AS n_ratings, avg(v.rating) AS avg_rating
FROM valid v JOIN raters r ON v.user_id = r.user_id JOIN occupations o ON r.occupation = o.occupation_id
JOIN tags t ON v.movie_id = t.movie_id GROUP BY o.occupation_id, o.occupation, t.tag""",
    "demographic_genre_means": _with(_RATINGS, _TAGS, f"""
people AS (SELECT user_id, {_GENDER} AS gender, {_FIVE_BANDS} AS age_band FROM raters
           WHERE {_GENDER} IN ('M', 'F') AND age IS NOT NULL)""")
    + """SELECT p.gender, p.age_band, t.tag, count(*) AS n_ratings, avg(v.rating) AS avg_rating
FROM valid v JOIN people p ON v.user_id = p.user_id JOIN tags t ON v.movie_id = t.movie_id GROUP BY 1, 2, 3""",
    "rater_activity": _with(_RATINGS)
    + """SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating,
       make_timestamp(min(epoch_s) * 1000000) AS first_ts, make_timestamp(max(epoch_s) * 1000000) AS last_ts
FROM valid GROUP BY user_id""",
    "movie_rating_histogram": _with(_RATINGS)
    + "SELECT movie_id, rating, count(*) AS n_ratings FROM valid GROUP BY movie_id, rating",
    "rater_sessions": _with(_RATINGS, """
g AS (SELECT user_id, epoch_s, epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s, shard, line_no) AS gap
      FROM valid),
f AS (SELECT user_id, epoch_s, CASE WHEN gap IS NULL OR gap > 1800 THEN 1 ELSE 0 END AS starts FROM g),
s AS (SELECT user_id, epoch_s,
             sum(starts) OVER (PARTITION BY user_id ORDER BY epoch_s, starts DESC ROWS UNBOUNDED PRECEDING) AS sid
      FROM f)""")
    + """SELECT user_id, make_timestamp(min(epoch_s) * 1000000) AS session_start,
       make_timestamp(max(epoch_s) * 1000000) AS session_end, count(*) AS n_ratings FROM s GROUP BY user_id, sid""",
    "similar_movies": _with(_RATINGS, """
um AS (SELECT user_id, movie_id, avg(rating) AS r FROM valid GROUP BY user_id, movie_id),
pr AS (SELECT x.movie_id, y.movie_id AS other_movie_id, count(*) AS n_common,
              sum(x.r * y.r) / (sqrt(sum(x.r * x.r)) * sqrt(sum(y.r * y.r))) AS similarity
       FROM um x JOIN um y ON x.user_id = y.user_id AND x.movie_id <> y.movie_id
       GROUP BY x.movie_id, y.movie_id HAVING count(*) >= 5),
rk AS (SELECT *, row_number() OVER (PARTITION BY movie_id
                                    ORDER BY similarity DESC NULLS LAST, n_common DESC, other_movie_id) AS rn FROM pr)""")
    + "SELECT movie_id, other_movie_id, n_common, similarity FROM rk WHERE rn <= 10",
    "duplicate_rating_groups": _with(_RATINGS)
    + """SELECT user_id, movie_id, rating, epoch_s, count(*) AS n_lines, count(DISTINCT shard) AS n_shards
FROM valid GROUP BY user_id, movie_id, rating, epoch_s HAVING count(*) > 1""",
    "late_rating_lines": _with(_RATINGS, """
m AS (SELECT *, max(epoch_s) OVER (PARTITION BY shard ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              AS max_seen_epoch_s FROM valid)""")
    + """SELECT shard, line_no, user_id, movie_id, epoch_s, max_seen_epoch_s, max_seen_epoch_s - epoch_s AS lateness_s
FROM m WHERE max_seen_epoch_s - epoch_s > 604800""",
}

# Stop list and token helpers over hotel_reviews.
_STOP = "sw AS (SELECT DISTINCT replace(word, chr(13), '') AS word FROM stopwords WHERE replace(word, chr(13), '') <> '')"
_TOKEN_RE = "'[\\p{L}\\p{N}]+'"


def _tokens_of(grain_cols: str, where: str = "") -> str:
    return f"""
grain AS (SELECT DISTINCT {grain_cols} FROM hotel_reviews {where}),
toks AS (SELECT {grain_cols.replace('review', 'unnest(regexp_extract_all(lower(review), ' + _TOKEN_RE + ')) AS word')}
         FROM grain),
kept AS (SELECT * FROM toks WHERE word NOT IN (SELECT word FROM sw))"""


def _top(keys: str, k: int = 5) -> str:
    return f"""
counts AS (SELECT {keys}, word, count(*) AS freq FROM kept GROUP BY {keys}, word),
ranked AS (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY freq DESC, word) AS rn FROM counts)"""


_ASPECT_COUNTS = """
c AS (SELECT sentiment, aspect, count(*) AS total FROM hotel_reviews WHERE sentiment IN ('negative', 'positive')
      GROUP BY sentiment, aspect),
r AS (SELECT *, row_number() OVER (PARTITION BY sentiment ORDER BY total DESC, aspect NULLS LAST) = 1 AS is_top FROM c)"""

TEXT_SQL = {
    "stopword_list": _with(_STOP) + "SELECT word FROM sw",
    "review_token_table": _with(_STOP, _tokens_of("id, review, category, aspect, sentiment"))
    + "SELECT id, word, category, aspect, sentiment FROM kept",
    "frequent_review_words": _with(_STOP, _tokens_of("id, review"))
    + "SELECT word, count(*) AS freq FROM kept GROUP BY word HAVING count(*) > 500",
    "review_category_counts": "SELECT category, count(*) AS total_comments FROM hotel_reviews GROUP BY category",
    "review_aspect_counts": "SELECT aspect, count(*) AS total_comments FROM hotel_reviews GROUP BY aspect",
    "aspect_sentiment_report": _with(_ASPECT_COUNTS) + "SELECT sentiment, aspect, total, is_top FROM r",
    "top_aspect_by_sentiment": _with(_ASPECT_COUNTS) + "SELECT sentiment, aspect, total FROM r WHERE is_top",
    "category_sentiment_top_words": _with(
        _STOP, _tokens_of("id, review, category, sentiment",
                          "WHERE sentiment IN ('positive', 'negative') AND category IS NOT NULL"),
        _top("category, sentiment"))
    + "SELECT category, sentiment, word, freq FROM ranked WHERE rn <= 5",
    "category_top_words": _with(_STOP, _tokens_of("id, review, category", "WHERE category IS NOT NULL"),
                                _top("category"))
    + "SELECT category, word, freq FROM ranked WHERE rn <= 5",
    "aspect_top_words": _with(_STOP, _tokens_of("id, review, aspect", "WHERE aspect IS NOT NULL"), _top("aspect"))
    + "SELECT aspect, word, freq FROM ranked WHERE rn <= 5",
    "review_word_stats": _with(_STOP, _tokens_of("id, review"))
    + "SELECT word, count(*) AS freq, count(DISTINCT id) AS n_reviews FROM kept GROUP BY word",
    "review_word_label_report": _with(_STOP, _tokens_of("id, review"))
    + """SELECT 'frequent_word' AS report, word AS name, count(*) AS total FROM kept GROUP BY word HAVING count(*) > 500
UNION ALL SELECT 'category', category, count(*) FROM hotel_reviews GROUP BY category
UNION ALL SELECT 'aspect', aspect, count(*) FROM hotel_reviews GROUP BY aspect""",
    "category_sentiment_counts": """SELECT category, count(*) FILTER (WHERE sentiment = 'positive') AS n_positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS n_negative, count(*) AS n_rows
FROM hotel_reviews GROUP BY category""",
    "review_annotation_checks": """SELECT 'repeated_row' AS check_name,
       CAST((SELECT count(*) FROM hotel_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hotel_reviews)) AS BIGINT)
         AS n_rows
UNION ALL SELECT 'null_review', count(*) FILTER (WHERE review IS NULL) FROM hotel_reviews
UNION ALL SELECT 'null_category', count(*) FILTER (WHERE category IS NULL) FROM hotel_reviews
UNION ALL SELECT 'null_aspect', count(*) FILTER (WHERE aspect IS NULL) FROM hotel_reviews
UNION ALL SELECT 'other_sentiment', count(*) FILTER (WHERE sentiment IS NULL OR sentiment NOT IN ('positive', 'negative'))
  FROM hotel_reviews
UNION ALL SELECT 'decomposed_text', count(*) FILTER (WHERE review IS NOT NULL AND nfc_normalize(review) <> review)
  FROM hotel_reviews""",
}

# Commerce helpers: de-duplicated tables, exact revenue and valid review scores.
_DEDUP = """o AS (SELECT DISTINCT * FROM shop_orders), l AS (SELECT DISTINCT * FROM order_lines)"""
_REV = "(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2)))"
_SCORE_TEXT = _trim("review_score")
_VALID = f"""v AS (
  SELECT * FROM (
    SELECT review_id, order_id, review_comment_message,
           CASE WHEN regexp_full_match({_SCORE_TEXT}, '[+-]?[0-9]+(\\.[0-9]+)?')
                THEN TRY_CAST(regexp_extract({_SCORE_TEXT}, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS score
    FROM order_reviews) WHERE score BETWEEN 1 AND 5)"""
_YM = ("CAST(year(order_purchase_timestamp) AS INTEGER) AS year, "
       "CAST(month(order_purchase_timestamp) AS INTEGER) AS month")
_CUST = ("c AS (SELECT DISTINCT customer_trx_id, subscriber_id, customer_country AS country FROM customer_list "
         "WHERE customer_trx_id IS NOT NULL)")


def _half_up(num: str, den: str, scale: int = 2) -> str:
    f = 10 ** scale
    return f"CASE WHEN {den} > 0 THEN ((2 * ({num}) * {f} + {den}) // (2 * {den})) / {float(f)} END"


def _days(end: str, start: str) -> str:
    return f"CAST(date_diff('day', CAST({start} AS DATE), CAST({end} AS DATE)) AS INTEGER)"


def _segments(key: str) -> str:
    return _with(_DEDUP, _CUST, f"""
val AS (SELECT order_id, sum({_REV}) AS val FROM l GROUP BY order_id),
j AS (SELECT c.{key} AS k, c.country, o.order_id, o.order_purchase_timestamp AS ts, val.val
      FROM o JOIN c ON o.customer_trx_id = c.customer_trx_id LEFT JOIN val ON o.order_id = val.order_id),
g AS (SELECT k AS customer_id, country, count(DISTINCT order_id) AS total_orders,
             sum(CAST(val * 100 AS BIGINT)) AS cents, count(val) AS nv, min(ts) AS first_purchase,
             max(ts) AS last_purchase FROM (SELECT DISTINCT * FROM j) GROUP BY k, country),
h AS (SELECT *, {_half_up('cents', 'nv', 0)} / 100.0 AS avg_order_value,
             {_days('last_purchase', 'first_purchase')} + 1 AS period_days FROM g)""") + f"""
SELECT customer_id, country, total_orders, avg_order_value, first_purchase, last_purchase, period_days,
       {_half_up('total_orders', 'period_days', 4)} AS frequency,
       CASE WHEN total_orders >= 5 AND avg_order_value >= 200 THEN 'VIP' WHEN total_orders >= 3 THEN 'Frequent'
            WHEN avg_order_value >= 200 THEN 'High_Value' ELSE 'Normal' END AS segment
FROM h ORDER BY total_orders DESC, avg_order_value DESC NULLS LAST, customer_id, country NULLS LAST LIMIT 200"""


_PAIRS = f"""pairs AS (
  SELECT l.order_id, l.product_id, l.seller_id, o.order_delivered_carrier_date AS carrier_ts,
         l.shipping_limit_date AS ship_limit_ts, {_days('o.order_delivered_carrier_date', 'l.shipping_limit_date')} AS delay_days
  FROM l JOIN o ON l.order_id = o.order_id
  WHERE o.order_delivered_carrier_date IS NOT NULL AND l.shipping_limit_date IS NOT NULL)"""

_DEL_DAYS = _days("order_delivered_customer_date", "order_purchase_timestamp")
_VS_DAYS = _days("order_delivered_customer_date", "order_estimated_delivery_date")

_PROFILE_TYPES = ("CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' "
                  "WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' "
                  "ELSE lower(data_type) END")

COMMERCE_SQL = {
    "commerce_table_profile": f"""SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
       {_PROFILE_TYPES} AS data_type FROM information_schema.columns
WHERE table_name IN ('shop_orders', 'customer_list', 'order_lines', 'order_reviews', 'products')""",
    "commerce_entity_counts": """SELECT 'orders' AS metric, CAST(count(DISTINCT order_id) AS BIGINT) AS value FROM shop_orders
UNION ALL SELECT 'customers', CAST(count(DISTINCT customer_trx_id) + max(CASE WHEN customer_trx_id IS NULL THEN 1 ELSE 0 END)
  AS BIGINT) FROM customer_list
UNION ALL SELECT 'sellers', CAST(count(DISTINCT seller_id) AS BIGINT) FROM order_lines""",
    "orders_by_country_report": """SELECT c.customer_country AS country, count(DISTINCT o.order_id) AS total_orders
FROM shop_orders o JOIN customer_list c ON o.customer_trx_id = c.customer_trx_id GROUP BY 1 ORDER BY 2 DESC""",
    "orders_by_month_report": f"""SELECT {_YM}, count(DISTINCT order_id) AS total_orders FROM shop_orders
GROUP BY 1, 2 ORDER BY year, month DESC""",
    "review_score_clean": _with(_VALID) + "SELECT review_id, order_id, score FROM v",
    "review_score_mean": _with(_VALID) + f"SELECT {_half_up('sum(score)', 'count(score)')} AS avg_score FROM v",
    "review_score_histogram": _with(_VALID) + "SELECT score, count(*) AS n_reviews FROM v GROUP BY score ORDER BY score",
    "review_score_report": _with(_VALID)
    + f"""SELECT score, count(*) AS n_reviews, (SELECT {_half_up('sum(score)', 'count(score)')} FROM v) AS avg_score
FROM v GROUP BY score""",
    "review_creation_parse": """WITH p AS (
  SELECT review_id, order_id,
         CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?')
              THEN coalesce(try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S'),
                            try_strptime(review_creation_date, '%Y-%m-%d %H:%M')) END AS created_ts,
         review_answer_timestamp AS answer_ts FROM order_reviews)
SELECT review_id, order_id, created_ts, answer_ts,
       CAST(floor(date_diff('second', created_ts, answer_ts) / 3600.0) AS BIGINT) AS answer_hours FROM p""",
    "category_revenue_report": _with(_DEDUP)
    + f"""SELECT p.product_category_name AS category, CAST(sum({_REV}) AS DOUBLE) AS total_revenue
FROM o JOIN l ON o.order_id = l.order_id LEFT JOIN products p ON l.product_id = p.product_id
WHERE o.order_purchase_timestamp >= TIMESTAMP '2024-01-01 00:00:00'
  AND o.order_purchase_timestamp < TIMESTAMP '2025-01-01 00:00:00'
GROUP BY 1 ORDER BY 2 DESC NULLS LAST""",
    "product_sales_review_report": _with(_DEDUP, _VALID, """
pairs AS (SELECT l.product_id, v.score FROM l LEFT JOIN v ON l.order_id = v.order_id)""")
    + f"""SELECT pairs.product_id, p.product_category_name AS category, count(*) AS quantity_sold,
       {_half_up('sum(score)', 'count(score)')} AS avg_score
FROM pairs LEFT JOIN products p ON pairs.product_id = p.product_id
GROUP BY pairs.product_id, p.product_category_name ORDER BY quantity_sold DESC, pairs.product_id LIMIT 100""",
    "shipping_delay_report": _with(_DEDUP, _PAIRS)
    + """SELECT * FROM pairs ORDER BY delay_days DESC, order_id, product_id, seller_id, carrier_ts, ship_limit_ts
LIMIT 100""",
    "customer_segment_report": _segments("customer_trx_id"),
    "subscriber_segments": _segments("subscriber_id"),
    "seller_ranking_report": _with(_DEDUP, f"""
s AS (SELECT seller_id, CAST(sum({_REV}) AS DOUBLE) AS total_revenue, count(DISTINCT order_id) AS total_orders
      FROM l GROUP BY seller_id)""")
    + """SELECT seller_id, total_revenue, total_orders,
       CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST, total_orders DESC) AS INTEGER) AS seller_rank
FROM s ORDER BY seller_rank, seller_id LIMIT 200""",
    "category_monthly_revenue": _with(_DEDUP)
    + f"""SELECT p.product_category_name AS category, {_YM}, count(*) AS units, CAST(sum({_REV}) AS DOUBLE) AS total_revenue
FROM o JOIN l ON o.order_id = l.order_id LEFT JOIN products p ON l.product_id = p.product_id GROUP BY 1, 2, 3""",
    "seller_delivery_performance": _with(_DEDUP, _PAIRS)
    + """SELECT seller_id, count(*) AS n_lines, count(*) FILTER (WHERE delay_days > 0) AS n_late,
       avg(delay_days) AS avg_delay_days, max(delay_days) AS max_delay_days FROM pairs GROUP BY seller_id""",
    "country_monthly_orders": f"""SELECT c.customer_country AS country, {_YM}, count(DISTINCT o.order_id) AS total_orders
FROM shop_orders o JOIN customer_list c ON o.customer_trx_id = c.customer_trx_id GROUP BY 1, 2, 3""",
    "order_fulfilment_times": f"""SELECT order_id, order_status,
       {_days('order_approved_at', 'order_purchase_timestamp')} AS approve_days,
       {_days('order_delivered_carrier_date', 'order_purchase_timestamp')} AS carrier_days,
       {_DEL_DAYS} AS deliver_days, {_VS_DAYS} AS vs_estimate_days, {_VS_DAYS} > 0 AS is_late
FROM (SELECT DISTINCT * FROM shop_orders)""",
    "monthly_delivery_stats": f"""WITH d AS (
  SELECT {_YM}, {_DEL_DAYS} AS dd, {_VS_DAYS} > 0 AS late FROM (SELECT DISTINCT * FROM shop_orders))
SELECT year, month, count(*) AS n_delivered, count(*) FILTER (WHERE late) AS n_late,
       count(*) FILTER (WHERE late) / count(*) AS late_share, avg(dd) AS avg_deliver_days
FROM d WHERE dd IS NOT NULL GROUP BY year, month""",
    "delivery_lateness_scores": _with(_DEDUP, _VALID)
    + f"""SELECT {_VS_DAYS} AS vs_estimate_days, count(*) AS n_reviews, avg(v.score) AS avg_score
FROM v JOIN o ON v.order_id = o.order_id WHERE {_VS_DAYS} IS NOT NULL GROUP BY 1""",
    "review_words_by_score": _with(_VALID, f"""
w AS (SELECT score, unnest(regexp_extract_all(lower(review_comment_message), {_TOKEN_RE})) AS word FROM v),
c AS (SELECT score, word, count(*) AS freq FROM w GROUP BY score, word),
r AS (SELECT *, row_number() OVER (PARTITION BY score ORDER BY freq DESC, word) AS rn FROM c)""")
    + "SELECT score, word, freq FROM r WHERE rn <= 10",
    "seller_category_revenue": _with(_DEDUP)
    + f"""SELECT l.seller_id, p.product_category_name AS category, count(*) AS units, CAST(sum({_REV}) AS DOUBLE) AS total_revenue
FROM l LEFT JOIN products p ON l.product_id = p.product_id GROUP BY 1, 2""",
    "country_revenue_summary": _with(_DEDUP, _CUST, f"""
j AS (SELECT o.order_id, c.country, c.subscriber_id FROM o JOIN c ON o.customer_trx_id = c.customer_trx_id),
counts AS (SELECT country, count(DISTINCT order_id) AS total_orders, count(DISTINCT subscriber_id) AS n_subscribers
           FROM j GROUP BY country),
oc AS (SELECT DISTINCT order_id, country FROM j),
rev AS (SELECT oc.country, sum({_REV}) AS r FROM oc JOIN l ON oc.order_id = l.order_id GROUP BY oc.country)""")
    + """SELECT counts.country, total_orders, n_subscribers, CAST(rev.r AS DOUBLE) AS total_revenue
FROM counts LEFT JOIN rev ON counts.country IS NOT DISTINCT FROM rev.country""",
    "order_status_monthly": f"""SELECT {_YM}, order_status, count(DISTINCT order_id) AS total_orders FROM shop_orders
GROUP BY 1, 2, 3""",
    "commerce_validation_report": _with(_VALID) + f"""
SELECT 'shop_orders' AS table_name, 'repeated_row' AS check_name,
       CAST((SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT)
         AS n_failing
UNION ALL SELECT 'shop_orders', 'null_customer', count(*) FILTER (WHERE customer_trx_id IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'carrier_before_purchase',
  count(*) FILTER (WHERE order_delivered_carrier_date < order_purchase_timestamp) FROM shop_orders
UNION ALL SELECT 'order_lines', 'repeated_row',
  (SELECT count(*) FROM order_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines))
UNION ALL SELECT 'order_lines', 'unknown_order', count(*) FROM (SELECT DISTINCT * FROM order_lines) d
  WHERE NOT EXISTS (SELECT 1 FROM shop_orders s WHERE s.order_id = d.order_id)
UNION ALL SELECT 'order_lines', 'unknown_product', count(*) FROM (SELECT DISTINCT * FROM order_lines) d
  WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = d.product_id)
UNION ALL SELECT 'order_lines', 'missing_money', count(*) FROM (SELECT DISTINCT * FROM order_lines)
  WHERE price IS NULL OR freight_value IS NULL
UNION ALL SELECT 'order_reviews', 'invalid_score', (SELECT count(*) FROM order_reviews) - (SELECT count(*) FROM v)
UNION ALL SELECT 'order_reviews', 'bad_creation_date', count(*) FILTER (WHERE review_creation_date IS NOT NULL AND NOT (
  regexp_full_match(review_creation_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?')
  AND coalesce(try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S'),
               try_strptime(review_creation_date, '%Y-%m-%d %H:%M')) IS NOT NULL)) FROM order_reviews
UNION ALL SELECT 'customer_list', 'repeated_row',
  (SELECT count(*) FROM customer_list) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_list))
UNION ALL SELECT 'customer_list', 'null_customer', count(*) FILTER (WHERE customer_trx_id IS NULL) FROM customer_list""",
    "seller_monthly_ranking": _with(_DEDUP, f"""
s AS (SELECT CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year,
             CAST(month(o.order_purchase_timestamp) AS INTEGER) AS month, l.seller_id,
             CAST(sum({_REV}) AS DOUBLE) AS total_revenue, count(DISTINCT l.order_id) AS total_orders
      FROM l JOIN o ON l.order_id = o.order_id GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY year, month ORDER BY total_revenue DESC NULLS LAST, total_orders DESC)
                     AS INTEGER) AS seller_rank FROM s)""")
    + "SELECT year, month, seller_id, total_revenue, total_orders, seller_rank FROM r WHERE seller_rank <= 10",
    "commerce_csv_export": """SELECT 'shop_orders' AS table_name, count(*) AS n_rows, true AS round_trip_ok FROM shop_orders
UNION ALL SELECT 'customer_list', count(*), true FROM customer_list
UNION ALL SELECT 'order_lines', count(*), true FROM order_lines
UNION ALL SELECT 'order_reviews', count(*), true FROM order_reviews
UNION ALL SELECT 'products', count(*), true FROM products""",
}

REFERENCE_SQL: dict[str, str] = {**RATING_SQL, **TEXT_SQL, **COMMERCE_SQL}

# Final results of the incremental jobs equal these batch statements over the whole tables.
STREAM_SQL = {
    "rating_stream_movie_stats": _with(_RATINGS)
    + "SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM valid GROUP BY movie_id",
    "rating_stream_daily_counts": _with(_RATINGS, """
m AS (SELECT *, max(epoch_s) OVER (PARTITION BY shard ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              AS seen FROM valid)""")
    + """SELECT CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM m WHERE seen IS NULL OR seen - epoch_s <= 604800 GROUP BY 1""",
    "movie_stats_shard_merge": _with(_RATINGS)
    + """SELECT movie_id, sum(rating) AS rating_sum, count(*) AS n_ratings, sum(rating) / count(*) AS avg_rating,
       max(shard) AS last_shard FROM valid GROUP BY movie_id""",
    "order_stream_monthly_orders": f"""SELECT {_YM}, count(DISTINCT order_id) AS total_orders FROM shop_orders
GROUP BY 1, 2""",
    "order_latest_review_upsert": """SELECT order_id, review_id, review_score, review_answer_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST,
                               review_id DESC, review_score DESC NULLS LAST) AS rn FROM order_reviews) WHERE rn = 1""",
    "review_stream_word_counts": _with(_STOP, _tokens_of("id, review, category, aspect, sentiment"))
    + "SELECT word, count(*) AS freq FROM kept GROUP BY word",
}

REFERENCE_SQL.update(STREAM_SQL)

REFERENCE_SQL["aspect_sentiment_stream_windows"] = """WITH a AS (
  SELECT CAST(date_trunc('week', posted_at) AS DATE) AS monday, aspect, sentiment
  FROM hotel_reviews JOIN review_posts USING (id) WHERE posted_at IS NOT NULL AND sentiment IN ('positive', 'negative')),
w AS (SELECT CAST(monday - INTERVAL (7 * k) DAY AS DATE) AS window_start, aspect, sentiment FROM a, range(4) AS r(k))
SELECT window_start, aspect, count(*) FILTER (WHERE sentiment = 'positive') AS n_positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS n_negative FROM w GROUP BY 1, 2"""

REFERENCE_SQL["review_sentiment_by_category_month"] = """SELECT category, CAST(year(posted_at) AS INTEGER) AS year,
       CAST(month(posted_at) AS INTEGER) AS month, count(*) FILTER (WHERE sentiment = 'positive') AS n_positive, count(*) AS n_rows,
       count(*) FILTER (WHERE sentiment = 'positive') / count(*) AS positive_share
FROM hotel_reviews LEFT JOIN review_posts USING (id) GROUP BY 1, 2, 3"""

REFERENCE_SQL["review_sentiment_lexicon"] = _with(_STOP, f"""
t AS (SELECT DISTINCT id, review, sentiment FROM hotel_reviews WHERE review IS NOT NULL AND sentiment IN ('positive', 'negative')),
n AS (SELECT count(*) FILTER (WHERE sentiment = 'positive') AS p, count(*) FILTER (WHERE sentiment = 'negative') AS n FROM t),
w AS (SELECT sentiment, unnest(list_distinct(regexp_extract_all(lower(review), {_TOKEN_RE}))) AS word FROM t),
c AS (SELECT word, count(*) FILTER (WHERE sentiment = 'positive') AS n_positive,
             count(*) FILTER (WHERE sentiment = 'negative') AS n_negative FROM w ANTI JOIN sw USING (word) GROUP BY word)"""
) + "SELECT c.*, ln(((n_positive + 1) / (p + 2)) / ((n_negative + 1) / (n + 2))) AS polarity FROM c, n"

_FACTS = _with(_DEDUP, f"""
lv AS (SELECT order_id, count(*) AS units, CAST(sum({_REV}) AS DOUBLE) AS order_value FROM l GROUP BY order_id),
rv AS ({STREAM_SQL["order_latest_review_upsert"]}),
rs AS (SELECT order_id, TRY_CAST(regexp_extract({_trim('review_score')}, '^([+-]?[0-9]+)(\\.[0-9]+)?$', 1) AS INTEGER) AS s FROM rv),
cc AS (SELECT customer_trx_id, min(customer_country) AS country FROM customer_list GROUP BY customer_trx_id),
facts AS (
  SELECT o.order_id, {_YM}, order_status, country, coalesce(units, 0) AS units, order_value,
         CASE WHEN s BETWEEN 1 AND 5 THEN s END AS review_score,
         CAST(date_diff('day', order_estimated_delivery_date, order_delivered_customer_date) AS INTEGER) AS vs_estimate_days
  FROM o LEFT JOIN lv ON o.order_id = lv.order_id LEFT JOIN rs ON o.order_id = rs.order_id
         LEFT JOIN cc ON o.customer_trx_id = cc.customer_trx_id)""")

REFERENCE_SQL["order_fact_table"] = _FACTS + "SELECT * FROM facts"

REFERENCE_SQL["products_bought_together"] = """WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines),
s AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
p AS (SELECT x.product_id, y.product_id AS other_product_id, count(*) AS n_orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT p.*, n_orders * (SELECT count(DISTINCT order_id) FROM order_lines) / (s.n * t.n) AS lift
FROM p JOIN s ON s.product_id = p.product_id JOIN s t ON t.product_id = p.other_product_id"""

REFERENCE_SQL["customer_cohort_retention"] = """WITH b AS (
  SELECT DISTINCT subscriber_id, year(order_purchase_timestamp) * 12 + month(order_purchase_timestamp) - 1 AS m
  FROM shop_orders JOIN customer_list USING (customer_trx_id)),
f AS (SELECT subscriber_id, min(m) AS c FROM b GROUP BY 1), z AS (SELECT c, count(*) AS cohort_size FROM f GROUP BY c)
SELECT CAST(c // 12 AS INTEGER) AS cohort_year, CAST(c % 12 + 1 AS INTEGER) AS cohort_month, CAST(m - c AS INTEGER) AS months_since,
       cohort_size, count(*) AS n_active, count(*) / cohort_size AS retention
FROM b JOIN f USING (subscriber_id) JOIN z USING (c) GROUP BY c, m, cohort_size"""

_SIMILAR = RATING_SQL["similar_movies"]
REFERENCE_SQL["movie_recommendations"] = f"WITH sim AS ({_SIMILAR}),\n" + _with(_RATINGS, _TITLES, """
um AS (SELECT user_id, movie_id, avg(rating) AS r FROM valid GROUP BY user_id, movie_id),
sc AS (SELECT user_id, other_movie_id AS movie_id, title, round(sum(similarity), 6) AS score
       FROM um JOIN sim USING (movie_id) JOIN titles ON titles.movie_id = other_movie_id WHERE r >= 4 GROUP BY ALL),
rk AS (SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC NULLS LAST, movie_id) AS INTEGER) AS position,
              movie_id, title, score FROM sc ANTI JOIN um USING (user_id, movie_id))""").removeprefix("WITH ") + "SELECT * FROM rk WHERE position <= 10"
