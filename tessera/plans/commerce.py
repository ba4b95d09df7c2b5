"""Web-shop analyses over orders, order lines, reviews, products and customer records.

Money is summed exactly as DECIMAL(18,2) (price and freight are read as doubles with two
decimals) and turned into a double only at the end; ratios are rounded half up in integer
cents. Identical repeated rows of orders and lines are removed with
:func:`tessera.operators.joins.dedup_on`, which de-duplicates inside the hash partitions of
``order_id`` so that the following join on ``order_id`` needs no second shuffle.
Per-seller and per-product work is pre-aggregated before it meets a dimension table, so a
seller or product holding a large share of lines is combined map-side and never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.bands import first_matching_label
from tessera.functions.numeric import half_up_ratio, money, whole_part_score
from tessera.functions.text import tokens
from tessera.functions.time import calendar_days_between, parse_minute_timestamp
from tessera.operators.joins import dedup_on
from tessera.operators.ranking import competition_rank, top_k_per_group
from tessera.operators.scans import union_metrics

PURCHASE_TS = "order_purchase_timestamp"


# --------------------------------------------------------------------------- shared pieces

def distinct_orders(orders: DataFrame) -> DataFrame:
    """Orders without identical repeated rows, hash-partitioned on order_id."""
    return dedup_on(orders, "order_id")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order lines without identical repeated rows, hash-partitioned on order_id."""
    return dedup_on(lines, "order_id")


def line_revenue(lines: DataFrame) -> Column:
    """price + freight_value as DECIMAL, NULL if either is NULL."""
    return money(lines["price"]) + money(lines["freight_value"])


def _money_out(total: Column) -> Column:
    return total.cast("double")


def year_range(ts: Column, year: int) -> Column:
    """``ts`` within one calendar year, written as a half-open range that reaches the Parquet scan."""
    start = F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    return (ts >= start) & (ts < end)


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews whose score text is a number with whole part 1..5; score is that whole part."""
    scored = reviews.select("review_id", "order_id", whole_part_score("review_score").alias("score"))
    return scored.filter(F.col("score").isNotNull())


def customer_countries(customers: DataFrame, key: str | None = None) -> DataFrame:
    """Distinct (customer_trx_id[, key], country) of the customer records with an id."""
    cols = ["customer_trx_id"] + ([key] if key and key != "customer_trx_id" else [])
    return (customers.filter(F.col("customer_trx_id").isNotNull())
            .select(*cols, F.col("customer_country").alias("country")).distinct())


# --------------------------------------------------------------------------- counts

def entity_counts(orders: DataFrame, customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct orders, customer records (NULL counted as one value) and sellers, as (metric, value)."""
    trx = F.col("customer_trx_id")
    return union_metrics({
        "orders": orders.agg(F.count_distinct("order_id")),
        "customers": customers.agg(F.count_distinct(trx) + F.max(F.when(trx.isNull(), 1).otherwise(0))),
        "sellers": lines.agg(F.count_distinct("seller_id")),
    })


def orders_by_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct orders per customer country (NULL a group), most first."""
    joined = orders.select("order_id", "customer_trx_id").join(customer_countries(customers), "customer_trx_id")
    return (joined.groupBy("country").agg(F.count_distinct("order_id").alias("total_orders"))
            .orderBy(F.desc("total_orders"), F.asc_nulls_last("country")))


def orders_by_month(orders: DataFrame) -> DataFrame:
    """Distinct orders per purchase (year, month); year ascending, month descending."""
    ts = F.col(PURCHASE_TS)
    return (orders.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
            .agg(F.count_distinct("order_id").alias("total_orders"))
            .orderBy(F.asc("year"), F.desc("month")))


def country_monthly_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct orders per customer country and purchase month."""
    ts = F.col(PURCHASE_TS)
    joined = (orders.select("order_id", "customer_trx_id", PURCHASE_TS)
              .join(customer_countries(customers), "customer_trx_id"))
    return joined.groupBy("country", F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        F.count_distinct("order_id").alias("total_orders"))


def order_status_monthly(orders: DataFrame) -> DataFrame:
    """Distinct orders per purchase month and order status."""
    ts = F.col(PURCHASE_TS)
    return orders.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"), "order_status").agg(
        F.count_distinct("order_id").alias("total_orders"))


# --------------------------------------------------------------------------- review scores

def review_score_mean(reviews: DataFrame) -> DataFrame:
    """Mean of all valid scores, half up to 2 decimals; NULL when there is none."""
    v = valid_reviews(reviews)
    return v.agg(half_up_ratio(F.coalesce(F.sum("score"), F.lit(0)), F.count("score")).alias("avg_score"))


def review_score_histogram(reviews: DataFrame) -> DataFrame:
    """Number of review rows per valid score."""
    return (valid_reviews(reviews).groupBy("score").agg(F.count(F.lit(1)).alias("n_reviews"))
            .orderBy("score"))


def review_score_report(reviews: DataFrame) -> DataFrame:
    """Histogram of valid scores with the overall mean on every row (a scalar subquery)."""
    mean = review_score_mean(reviews).scalar()
    return review_score_histogram(reviews).withColumn("avg_score", mean)


def review_creation_times(reviews: DataFrame) -> DataFrame:
    """Creation time read from text (with or without seconds), answer time and whole hours between."""
    created = parse_minute_timestamp("review_creation_date")
    answer = F.col("review_answer_timestamp").cast("timestamp_ntz")
    out = reviews.select("review_id", "order_id", created.alias("created_ts"), answer.alias("answer_ts"))
    secs = F.timestamp_diff("SECOND", F.col("created_ts"), F.col("answer_ts"))
    hours = ((secs - F.pmod(secs, F.lit(3600))) / 3600).cast("bigint")
    return out.withColumn("answer_hours", hours)


# --------------------------------------------------------------------------- revenue

def category_revenue(orders: DataFrame, lines: DataFrame, products: DataFrame, year: int = 2024) -> DataFrame:
    """Revenue per product category for orders purchased in ``year``, largest first.

    Lines of the year's orders are summed per product before the product join, so the join
    sees one row per product.
    """
    in_year = distinct_orders(orders.filter(year_range(F.col(PURCHASE_TS), year)).select("order_id"))
    joined = distinct_lines(lines).join(in_year, "order_id")
    per_product = joined.groupBy("product_id").agg(F.sum(line_revenue(joined)).alias("_rev"))
    cats = per_product.join(products.select("product_id", "product_category_name"), "product_id", "left")
    return (cats.groupBy(F.col("product_category_name").alias("category"))
            .agg(_money_out(F.sum("_rev")).alias("total_revenue"))
            .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("category")))


def category_monthly_revenue(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines and revenue per (category, purchase year, month)."""
    ts = F.col(PURCHASE_TS)
    o = distinct_orders(orders.select("order_id", PURCHASE_TS))
    joined = distinct_lines(lines).join(o, "order_id")
    per_product = joined.groupBy("product_id", F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        F.count(F.lit(1)).alias("_units"), F.sum(line_revenue(joined)).alias("_rev"))
    cats = per_product.join(products.select("product_id", "product_category_name"), "product_id", "left")
    return cats.groupBy(F.col("product_category_name").alias("category"), "year", "month").agg(
        F.sum("_units").alias("units"), _money_out(F.sum("_rev")).alias("total_revenue"))


def seller_category_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines and revenue per (seller, category); lines are summed per (seller, product) first."""
    d = lines.distinct()
    per_pair = d.groupBy("seller_id", "product_id").agg(F.count(F.lit(1)).alias("_units"),
                                                         F.sum(line_revenue(d)).alias("_rev"))
    cats = per_pair.join(products.select("product_id", "product_category_name"), "product_id", "left")
    return cats.groupBy("seller_id", F.col("product_category_name").alias("category")).agg(
        F.sum("_units").alias("units"), _money_out(F.sum("_rev")).alias("total_revenue"))


def order_values(lines: DataFrame) -> DataFrame:
    """Per order with lines: exact sum of line revenue (lines with a NULL add nothing), NULL if none has one."""
    d = distinct_lines(lines)
    return d.groupBy("order_id").agg(F.sum(line_revenue(d)).alias("order_value"))


def country_revenue_summary(orders: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct orders, distinct persons and revenue per customer country."""
    o = distinct_orders(orders.select("order_id", "customer_trx_id"))
    people = customer_countries(customers, "subscriber_id")
    joined = o.join(people, "customer_trx_id")
    counts = joined.groupBy("country").agg(F.count_distinct("order_id").alias("total_orders"),
                                           F.count_distinct("subscriber_id").alias("n_subscribers"))
    order_country = joined.select("order_id", "country").distinct()
    revenue = (order_country.join(order_values(lines), "order_id")
               .groupBy(F.col("country").alias("_rc")).agg(F.sum("order_value").alias("_rev")))
    return (counts.join(revenue, F.col("country").eqNullSafe(F.col("_rc")), "left")
            .select("country", "total_orders", "n_subscribers", _money_out(F.col("_rev")).alias("total_revenue")))


def product_sales_reviews(lines: DataFrame, reviews: DataFrame, products: DataFrame, limit: int | None = 100,
                          count_units_once: bool = False) -> DataFrame:
    """Units sold and mean valid score per product, most units first.

    A line pairs with every valid review of its order (an order with two valid reviews counts
    its lines twice), or stays alone when there is none; with ``count_units_once`` each line
    counts once in ``quantity_sold`` instead. Reviews are reduced to (count, sum) per order
    before the join, so the pairs are counted without being materialised.
    """
    per_order = valid_reviews(reviews).groupBy("order_id").agg(F.count(F.lit(1)).alias("_rn"),
                                                                F.sum("score").alias("_rs"))
    joined = distinct_lines(lines).select("order_id", "product_id").join(per_order, "order_id", "left")
    per_product = joined.groupBy("product_id").agg(
        (F.count(F.lit(1)) if count_units_once else F.sum(F.greatest(F.coalesce("_rn", F.lit(0)), F.lit(1))))
        .alias("quantity_sold"),
        F.sum(F.coalesce("_rs", F.lit(0))).alias("_ssum"),
        F.sum(F.coalesce("_rn", F.lit(0))).alias("_scnt"))
    out = (per_product.join(products.select("product_id", "product_category_name"), "product_id", "left")
           .select("product_id", F.col("product_category_name").alias("category"),
                   F.col("quantity_sold").cast("bigint").alias("quantity_sold"),
                   half_up_ratio(F.col("_ssum"), F.col("_scnt")).alias("avg_score")))
    ordered = out.orderBy(F.desc("quantity_sold"), F.asc("product_id"))
    return ordered.limit(limit) if limit is not None else ordered


# --------------------------------------------------------------------------- delivery

def shipping_pairs(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """(line, order) pairs with both carrier and shipping-limit times, and the delay in calendar days."""
    o = distinct_orders(orders.select("order_id", F.col("order_delivered_carrier_date").alias("carrier_ts")))
    ln = distinct_lines(lines)
    joined = ln.join(o, "order_id")
    return (joined.filter(F.col("carrier_ts").isNotNull() & F.col("shipping_limit_date").isNotNull())
            .select("order_id", "product_id", "seller_id", "carrier_ts",
                    F.col("shipping_limit_date").alias("ship_limit_ts"),
                    calendar_days_between("carrier_ts", "shipping_limit_date").alias("delay_days")))


def shipping_delay(orders: DataFrame, lines: DataFrame, limit: int | None = 100) -> DataFrame:
    """Lines handed to the carrier latest relative to their deadline (positive is late)."""
    ordered = shipping_pairs(orders, lines).orderBy(
        F.desc("delay_days"), "order_id", "product_id", "seller_id", "carrier_ts", "ship_limit_ts")
    return ordered.limit(limit) if limit is not None else ordered


def seller_delivery_performance(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per seller, how often and how late lines reach the carrier after the deadline."""
    p = shipping_pairs(orders, lines)
    d = F.col("delay_days")
    return p.groupBy("seller_id").agg(F.count(F.lit(1)).alias("n_lines"), F.count(F.when(d > 0, 1)).alias("n_late"),
                                      F.avg(d).alias("avg_delay_days"), F.max(d).alias("max_delay_days"))


def order_fulfilment_times(orders: DataFrame) -> DataFrame:
    """Per order, calendar days from purchase to approval, carrier and delivery, and delivery versus estimate."""
    o = orders.distinct()
    p = F.col(PURCHASE_TS)
    vs = calendar_days_between("order_delivered_customer_date", "order_estimated_delivery_date")
    return o.select("order_id", "order_status",
                    calendar_days_between("order_approved_at", p).alias("approve_days"),
                    calendar_days_between("order_delivered_carrier_date", p).alias("carrier_days"),
                    calendar_days_between("order_delivered_customer_date", p).alias("deliver_days"),
                    vs.alias("vs_estimate_days"), (vs > 0).alias("is_late"))


def monthly_delivery_stats(orders: DataFrame) -> DataFrame:
    """Per purchase month: delivered orders, late share and mean delivery days."""
    o = orders.distinct()
    ts = F.col(PURCHASE_TS)
    deliver = calendar_days_between("order_delivered_customer_date", ts)
    vs = calendar_days_between("order_delivered_customer_date", "order_estimated_delivery_date")
    delivered = o.select(F.year(ts).alias("year"), F.month(ts).alias("month"), deliver.alias("_d"),
                         (vs > 0).alias("_late")).filter(F.col("_d").isNotNull())
    agg = delivered.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_delivered"),
                                                 F.count(F.when(F.col("_late"), 1)).alias("n_late"),
                                                 F.avg("_d").alias("avg_deliver_days"))
    return agg.select("year", "month", "n_delivered", "n_late",
                      (F.col("n_late") / F.col("n_delivered")).alias("late_share"), "avg_deliver_days")


def delivery_lateness_scores(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean valid score per days-after-estimate value; reviews are summed per order before the join."""
    vs = calendar_days_between("order_delivered_customer_date", "order_estimated_delivery_date")
    o = distinct_orders(orders.select("order_id", vs.alias("vs_estimate_days"))).filter(
        F.col("vs_estimate_days").isNotNull())
    per_order = valid_reviews(reviews).groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"),
                                                                F.sum("score").alias("_s"))
    joined = per_order.join(o, "order_id")
    return joined.groupBy("vs_estimate_days").agg(F.sum("_n").alias("n_reviews"),
                                                  (F.sum("_s") / F.sum("_n")).alias("avg_score"))


# --------------------------------------------------------------------------- people

def customer_segments(orders: DataFrame, lines: DataFrame, customers: DataFrame, key: str = "customer_trx_id",
                      vip_orders: int = 5, frequent_orders: int = 3, high_value: float = 200,
                      limit: int | None = 200) -> DataFrame:
    """Order count, mean order value, activity span, frequency and segment per (key, country).

    An order's value is the exact sum of its line revenue; orders without lines count in
    ``total_orders`` but not in the mean. The first matching rule names the segment: VIP,
    Frequent, High_Value, else Normal. Keeps ``limit`` rows: most orders, then highest value,
    then smaller key.
    """
    o = distinct_orders(orders.select("order_id", "customer_trx_id", PURCHASE_TS))
    valued = o.join(order_values(lines), "order_id", "left")
    people = customer_countries(customers, key)
    joined = valued.join(people, "customer_trx_id")
    cents = (F.col("order_value") * 100).cast("bigint")
    grouped = joined.groupBy(F.col(key).alias("customer_id"), "country").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum(cents).alias("_cents"), F.count("order_value").alias("_valued"),
        F.min(PURCHASE_TS).alias("first_purchase"), F.max(PURCHASE_TS).alias("last_purchase"))
    period = calendar_days_between("last_purchase", "first_purchase") + 1
    mean_cents = half_up_ratio(F.col("_cents"), F.col("_valued"), scale=0)
    shaped = (grouped.withColumn("avg_order_value", mean_cents / 100.0)
              .withColumn("period_days", period.cast("int"))
              .withColumn("frequency", half_up_ratio(F.col("total_orders"), F.col("period_days"), 4)))
    n, v = F.col("total_orders"), F.col("avg_order_value")
    segment = first_matching_label([
        ((n >= vip_orders) & (v >= high_value), "VIP"),
        (n >= frequent_orders, "Frequent"),
        (v >= high_value, "High_Value"),
    ], "Normal")
    out = shaped.withColumn("segment", segment).select(
        "customer_id", "country", "total_orders", "avg_order_value", "first_purchase", "last_purchase",
        "period_days", "frequency", "segment")
    ordered = out.orderBy(F.desc("total_orders"), F.desc_nulls_last("avg_order_value"), F.asc("customer_id"),
                          F.asc_nulls_last("country"))
    return ordered.limit(limit) if limit is not None else ordered


def seller_ranking(lines: DataFrame, limit: int | None = 200) -> DataFrame:
    """Sellers ranked by rounded revenue, then distinct orders; ties share a rank and leave gaps."""
    d = lines.distinct()
    per_seller = d.groupBy("seller_id").agg(_money_out(F.sum(line_revenue(d))).alias("total_revenue"),
                                            F.count_distinct("order_id").alias("total_orders"))
    ranked = competition_rank(per_seller, [F.desc_nulls_last("total_revenue"), F.desc("total_orders")], limit,
                              [F.asc("seller_id")], rank_col="seller_rank")
    return ranked.select("seller_id", "total_revenue", "total_orders",
                         F.col("seller_rank").cast("int").alias("seller_rank"))


# --------------------------------------------------------------------------- review text

def review_words_by_score(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent comment words per valid score (no stop list), ties to the smaller word."""
    scored = reviews.select(whole_part_score("review_score").alias("score"), "review_comment_message").filter(
        F.col("score").isNotNull())
    words = scored.select("score", F.explode(tokens("review_comment_message")).alias("word"))
    counts = words.groupBy("score", "word").agg(F.count(F.lit(1)).alias("freq"))
    return top_k_per_group(counts, ["score"], [F.desc("freq"), F.asc("word")], k)


# --------------------------------------------------------------------------- validation

def validation_report(orders: DataFrame, lines: DataFrame, reviews: DataFrame, products: DataFrame,
                      customers: DataFrame) -> DataFrame:
    """Rows failing integrity checks, per (table, check); every check appears, 0 when none fails."""
    def stacked(table: str, agg: DataFrame) -> DataFrame:
        return agg.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("check_name"),
                     F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("n_failing")) for c in agg.columns]))
            .alias("_c")).select("_c.*")

    def counted(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))

    n = F.col("_n")
    og = counted(orders)
    o_checks = og.agg(
        F.sum(n - 1).alias("repeated_row"),
        F.sum(F.when(F.col("customer_trx_id").isNull(), n).otherwise(0)).alias("null_customer"),
        F.sum(F.when(F.col("order_delivered_carrier_date") < F.col(PURCHASE_TS), n).otherwise(0))
        .alias("carrier_before_purchase"))

    lg = counted(lines)
    known_orders = orders.select("order_id").distinct().withColumn("_ko", F.lit(True))
    known_products = products.select("product_id").distinct().withColumn("_kp", F.lit(True))
    flagged = lg.join(known_orders, "order_id", "left").join(known_products, "product_id", "left")
    l_checks = flagged.agg(
        F.sum(n - 1).alias("repeated_row"),
        F.count(F.when(F.col("_ko").isNull(), 1)).alias("unknown_order"),
        F.count(F.when(F.col("_kp").isNull(), 1)).alias("unknown_product"),
        F.count(F.when(F.col("price").isNull() | F.col("freight_value").isNull(), 1)).alias("missing_money"))

    created = F.col("review_creation_date")
    r_checks = reviews.agg(
        F.count(F.when(whole_part_score("review_score").isNull(), 1)).alias("invalid_score"),
        F.count(F.when(created.isNotNull() & parse_minute_timestamp(created).isNull(), 1))
        .alias("bad_creation_date"))

    cg = counted(customers)
    c_checks = cg.agg(F.sum(n - 1).alias("repeated_row"),
                      F.sum(F.when(F.col("customer_trx_id").isNull(), n).otherwise(0)).alias("null_customer"))

    return (stacked("shop_orders", o_checks).unionByName(stacked("order_lines", l_checks))
            .unionByName(stacked("order_reviews", r_checks)).unionByName(stacked("customer_list", c_checks)))


def seller_monthly_ranking(orders: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` top sellers of each purchase month by revenue, then distinct orders.

    Revenue is exact; ``seller_rank`` is 1 + the number of sellers of that month with more
    revenue, or equal revenue and more orders (NULL revenue ranks last), so ties share a
    rank and leave gaps, and every seller whose rank is at most ``k`` is kept. Lines are
    summed per (month, seller) before ranking, and the rank filter lets Spark cut each
    month's candidates before the shuffle.
    """
    ts = F.col(PURCHASE_TS)
    o = distinct_orders(orders.select("order_id", PURCHASE_TS))
    joined = distinct_lines(lines).join(o, "order_id")
    per_seller = joined.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"), "seller_id").agg(
        _money_out(F.sum(line_revenue(joined))).alias("total_revenue"),
        F.count_distinct("order_id").alias("total_orders"))
    w = Window.partitionBy("year", "month").orderBy(F.desc_nulls_last("total_revenue"), F.desc("total_orders"))
    ranked = per_seller.withColumn("seller_rank", F.rank().over(w).cast("int"))
    return ranked.filter(F.col("seller_rank") <= k)
