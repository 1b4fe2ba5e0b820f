"""Business and monitoring reports over the event archive.

Every report is a chain of aggregations. Distinct counts are written as two
explicit aggregation levels (first per key and cart, then per key) so each
level combines map-side and a hot key (the shared guest account, the null
cart) is reduced before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlytics.functions.columns import base10_long, day_key, hour_key, is_type, split_ids
from cartlytics.operators.aggregates import (
    cart_added_count, cart_duration_since_login, cart_duration_span, cart_not_bought,
    cart_removed_count, cart_thinking_time,
)
from cartlytics.operators.filters import typed_events
from cartlytics.schemas import ADDED, BUY, DISCARD, LOGIN, REMOVED


def _typed_carts(events: DataFrame) -> DataFrame:
    return events.where(F.col("type").isNotNull() & F.col("cart").isNotNull())


def _cart_outcomes(events: DataFrame, key_name: str, key) -> DataFrame:
    """Per (slice key, cart): flags for login, add, purchase and discard."""
    return (_typed_carts(events)
            .groupBy(key.alias(key_name), "cart")
            .agg(F.bool_or(is_type(BUY)).alias("bought"),
                 F.bool_or(is_type(DISCARD)).alias("discarded"),
                 F.bool_or(is_type(LOGIN)).alias("has_login"),
                 F.bool_or(is_type(ADDED)).alias("has_add")))


def hourly_abandonment_rate(events: DataFrame) -> DataFrame:
    """Per arrival hour: carts bought, discarded (not bought) and still open."""
    per_cart = _cart_outcomes(events, "hour", hour_key())
    out = per_cart.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_carts"),
        F.count_if("bought").alias("n_bought"),
        F.count_if(~F.col("bought") & F.col("discarded")).alias("n_discarded"),
        F.count_if(~F.col("bought") & ~F.col("discarded")).alias("n_open"))
    return out.withColumn("not_bought_share",
                          F.lit(1.0) - F.col("n_bought") / F.col("n_carts"))


def daily_cart_funnel(events: DataFrame) -> DataFrame:
    """Per arrival day: carts that logged in, added, closed and bought."""
    per_cart = _cart_outcomes(events, "day", day_key())
    return per_cart.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_carts"),
        F.count_if("has_login").alias("n_login"),
        F.count_if("has_add").alias("n_add"),
        F.count_if(F.col("bought") | F.col("discarded")).alias("n_close"),
        F.count_if("bought").alias("n_buy"))


def daily_cart_kpis(events: DataFrame) -> DataFrame:
    """Per arrival day: average adds, removals, session length and thinking time."""
    per_cart = (typed_events(events)
                .groupBy(day_key().alias("day"), "cart")
                .agg(cart_added_count().alias("added"),
                     cart_removed_count().alias("removed"),
                     cart_duration_since_login().alias("duration"),
                     cart_thinking_time().alias("thinking"),
                     cart_not_bought().alias("not_bought")))
    return per_cart.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_carts"),
        F.avg("added").alias("avg_added"),
        F.avg("removed").alias("avg_removed"),
        F.avg("duration").alias("avg_duration"),
        F.avg("thinking").alias("avg_thinking"),
        F.avg(F.col("not_bought").cast("double")).alias("not_bought_share"))


def customer_daily_activity(events: DataFrame) -> DataFrame:
    """Per customer and arrival day: events, carts and carts bought."""
    per_cart = (typed_events(events)
                .groupBy("customer", day_key().alias("day"), "cart")
                .agg(F.count(F.lit(1)).alias("n"), F.bool_or(is_type(BUY)).alias("bought")))
    return per_cart.groupBy("customer", "day").agg(
        F.sum("n").alias("n_events"),
        F.count("cart").alias("n_carts"),
        F.count_if(F.col("cart").isNotNull() & F.col("bought")).alias("n_bought"))


def product_activity(events: DataFrame) -> DataFrame:
    """Per product id: adds, removes, carts adding it, and final-basket appearances."""
    pid = base10_long("product")
    actions = (events.where(F.col("type").isin(ADDED, REMOVED) & pid.isNotNull())
               .groupBy(pid.alias("product"), "cart")
               .agg(F.count_if(is_type(ADDED)).alias("a"), F.count_if(is_type(REMOVED)).alias("r"))
               .groupBy("product")
               .agg(F.sum("a").alias("n_added"), F.sum("r").alias("n_removed"),
                    F.count_if(F.col("cart").isNotNull() & (F.col("a") > 0)).alias("n_carts"),
                    F.lit(0).cast("bigint").alias("n_in_bought"),
                    F.lit(0).cast("bigint").alias("n_in_discarded")))
    pieces = (events.where(F.col("type").isin(BUY, DISCARD))
              .select("type", F.explode(split_ids("productlist")).alias("piece"))
              .select("type", base10_long("piece").alias("product"))
              .where(F.col("product").isNotNull())
              .groupBy("product")
              .agg(F.lit(0).cast("bigint").alias("n_added"),
                   F.lit(0).cast("bigint").alias("n_removed"),
                   F.lit(0).cast("bigint").alias("n_carts"),
                   F.count_if(is_type(BUY)).alias("n_in_bought"),
                   F.count_if(is_type(DISCARD)).alias("n_in_discarded")))
    counts = ["n_added", "n_removed", "n_carts", "n_in_bought", "n_in_discarded"]
    return (actions.unionByName(pieces)
            .groupBy("product").agg(*[F.sum(c).alias(c) for c in counts])
            .where(F.greatest(*[F.col(c) for c in counts]) > 0))


def top_added_products_daily(events: DataFrame, k: int = 10) -> DataFrame:
    """Per arrival day, the ``k`` most-added products (ties by smaller id)."""
    pid = base10_long("product")
    counts = (events.where(is_type(ADDED) & pid.isNotNull())
              .groupBy(day_key().alias("day"), pid.alias("product"))
              .agg(F.count(F.lit(1)).alias("n_added")))
    w = Window.partitionBy("day").orderBy(F.col("n_added").desc(), F.col("product").asc())
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int"), "product", "n_added"))


def arrival_lag_by_hour(events: DataFrame, late_after: int = 3600) -> DataFrame:
    """Per arrival hour: how far records arrive after their event time."""
    # Whole seconds since the epoch, rounded down (exact integer arithmetic).
    arrival_seconds = F.expr("div(unix_micros(arrival_ts) - pmod(unix_micros(arrival_ts), 1000000), 1000000)")
    lag = F.try_subtract(arrival_seconds, F.col("timestamp"))
    return (events.select(hour_key().alias("hour"), lag.alias("lag"))
            .groupBy("hour")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count("lag").alias("n_timed"),
                 F.min("lag").alias("min_lag"),
                 F.max("lag").alias("max_lag"),
                 F.count_if(F.col("lag") > late_after).alias("n_late"),
                 F.count_if(F.col("lag") < 0).alias("n_ahead")))


def cart_fragment_report(events: DataFrame) -> DataFrame:
    """Carts whose events arrived in two or more hours (split into partial rows).

    Hours are aggregated as epoch-hour numbers (fixed width, so both levels
    hash-aggregate) and formatted only for the reported rows.
    """
    epoch_hour = F.floor(F.unix_micros("arrival_ts") / F.lit(3_600_000_000)).cast("bigint")
    per_hour = (_typed_carts(events)
                .groupBy("cart", epoch_hour.alias("h"))
                .agg(F.count(F.lit(1)).alias("n")))

    def as_key(c: str):
        return hour_key(F.timestamp_seconds(F.col(c) * F.lit(3600)))

    return (per_hour.groupBy("cart")
            .agg(F.count(F.lit(1)).cast("int").alias("n_hours"),
                 F.min("h").alias("first"), F.max("h").alias("last"),
                 F.sum("n").alias("n_rows"))
            .where(F.col("n_hours") >= 2)
            .select("cart", "n_hours", as_key("first").alias("first_hour"),
                    as_key("last").alias("last_hour"), "n_rows"))


def hourly_event_type_counts(events: DataFrame) -> DataFrame:
    """Per arrival hour and exact type text (null its own group): rows and carts."""
    per_cart = (events.groupBy(hour_key().alias("hour"), "type", "cart")
                .agg(F.count(F.lit(1)).alias("n")))
    return per_cart.groupBy("hour", "type").agg(F.sum("n").alias("n_rows"),
                                                F.count("cart").alias("n_carts"))


def hourly_duration_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per arrival hour: approximate p50 and p90 of cart duration and thinking time.

    The quantile sketch returns values that occur in the data, with a rank
    error of at most n / ``accuracy``.
    """
    per_cart = (typed_events(events)
                .groupBy(hour_key().alias("hour"), "cart")
                .agg(cart_duration_span().alias("duration"),
                     cart_thinking_time().alias("thinking")))
    q = F.array(F.lit(0.5), F.lit(0.9))
    out = per_cart.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_carts"),
        F.percentile_approx("duration", q, accuracy).alias("d"),
        F.percentile_approx("thinking", q, accuracy).alias("t"))
    return out.select("hour", "n_carts",
                      F.col("d")[0].alias("duration_p50"), F.col("d")[1].alias("duration_p90"),
                      F.col("t")[0].alias("thinking_p50"), F.col("t")[1].alias("thinking_p90"))


def daily_distinct_estimates(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per arrival day: exact typed rows, estimated distinct customers and carts (HLL++)."""
    return (typed_events(events)
            .groupBy(day_key().alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct("customer", rsd).alias("customers"),
                 F.approx_count_distinct("cart", rsd).alias("carts")))


def daily_heavy_added_products(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Per arrival day: products whose add count is at least ``share`` of the day's adds.

    Counts are combined map-side per (day, product), so memory per task is
    bounded by the products seen in that task, not by the number of rows.
    """
    pid = base10_long("product")
    counts = (events.where(is_type(ADDED) & pid.isNotNull())
              .groupBy(day_key().alias("day"), pid.alias("product"))
              .agg(F.count(F.lit(1)).alias("est_added")))
    totals = counts.groupBy("day").agg(F.sum("est_added").alias("n_day"))
    return (counts.join(totals, "day")
            .where(F.col("est_added") >= F.lit(share) * F.col("n_day"))
            .select("day", "product", "est_added", "n_day"))


# DuckDB statements of the reports, used to test them. Hours and days are UTC.
HOURLY_ABANDONMENT_RATE_SQL = """
WITH c AS (
  SELECT strftime(arrival_ts AT TIME ZONE 'UTC', '%Y/%m/%d/%H') AS hour, cart,
         bool_or(type = 'cartBuy') AS bought, bool_or(type = 'cartDiscard') AS discarded
  FROM cart_events WHERE type IS NOT NULL AND cart IS NOT NULL GROUP BY 1, 2)
SELECT hour, count(*) AS n_carts,
       count(*) FILTER (WHERE bought) AS n_bought,
       count(*) FILTER (WHERE NOT bought AND discarded) AS n_discarded,
       count(*) FILTER (WHERE NOT bought AND NOT discarded) AS n_open,
       1 - (count(*) FILTER (WHERE bought)) / count(*) AS not_bought_share
FROM c GROUP BY hour
"""

DAILY_CART_FUNNEL_SQL = """
WITH c AS (
  SELECT strftime(arrival_ts AT TIME ZONE 'UTC', '%Y/%m/%d') AS day, cart,
         bool_or(type = 'login') AS l, bool_or(type = 'productAdded') AS a,
         bool_or(type IN ('cartBuy', 'cartDiscard')) AS c, bool_or(type = 'cartBuy') AS b
  FROM cart_events WHERE type IS NOT NULL AND cart IS NOT NULL GROUP BY 1, 2)
SELECT day, count(*) AS n_carts, count(*) FILTER (WHERE l) AS n_login,
       count(*) FILTER (WHERE a) AS n_add, count(*) FILTER (WHERE c) AS n_close,
       count(*) FILTER (WHERE b) AS n_buy
FROM c GROUP BY day
"""

DAILY_CART_KPIS_SQL = """
WITH c AS (
  SELECT strftime(arrival_ts AT TIME ZONE 'UTC', '%Y/%m/%d') AS day, cart,
         count(*) FILTER (WHERE type = 'productAdded') AS added,
         count(*) FILTER (WHERE type = 'productRemoved') AS removed,
         max("timestamp") - min("timestamp") FILTER (WHERE type = 'login') AS duration,
         max("timestamp") - max("timestamp") FILTER (WHERE type = 'productAdded') AS thinking,
         count(*) FILTER (WHERE type = 'cartBuy') = 0 AS not_bought
  FROM cart_events WHERE type IS NOT NULL GROUP BY 1, 2)
SELECT day, count(*) AS n_carts, avg(added) AS avg_added, avg(removed) AS avg_removed,
       avg(duration) AS avg_duration, avg(thinking) AS avg_thinking,
       avg(CAST(not_bought AS INTEGER)) AS not_bought_share
FROM c GROUP BY day
"""

CUSTOMER_DAILY_ACTIVITY_SQL = """
SELECT customer, strftime(arrival_ts AT TIME ZONE 'UTC', '%Y/%m/%d') AS day,
       count(*) AS n_events, count(DISTINCT cart) AS n_carts,
       count(DISTINCT cart) FILTER (WHERE type = 'cartBuy') AS n_bought
FROM cart_events WHERE type IS NOT NULL GROUP BY 1, 2
"""

PRODUCT_ACTIVITY_SQL = """
WITH a AS (
  SELECT TRY_CAST(product AS BIGINT) AS product, type, cart FROM cart_events
  WHERE type IN ('productAdded', 'productRemoved') AND regexp_full_match(product, '[+-]?[0-9]+')),
act AS (
  SELECT product, count(*) FILTER (WHERE type = 'productAdded') AS n_added,
         count(*) FILTER (WHERE type = 'productRemoved') AS n_removed,
         count(DISTINCT cart) FILTER (WHERE type = 'productAdded') AS n_carts
  FROM a WHERE product IS NOT NULL GROUP BY 1),
pieces AS (
  SELECT type, unnest(string_split(productlist, '-')) AS piece FROM cart_events
  WHERE type IN ('cartBuy', 'cartDiscard')),
bas AS (
  SELECT TRY_CAST(piece AS BIGINT) AS product,
         count(*) FILTER (WHERE type = 'cartBuy') AS n_in_bought,
         count(*) FILTER (WHERE type = 'cartDiscard') AS n_in_discarded
  FROM pieces WHERE regexp_full_match(piece, '[+-]?[0-9]+') AND TRY_CAST(piece AS BIGINT) IS NOT NULL
  GROUP BY 1)
SELECT product, coalesce(n_added, 0) AS n_added, coalesce(n_removed, 0) AS n_removed,
       coalesce(n_carts, 0) AS n_carts, coalesce(n_in_bought, 0) AS n_in_bought,
       coalesce(n_in_discarded, 0) AS n_in_discarded
FROM act FULL OUTER JOIN bas USING (product)
"""

TOP_ADDED_PRODUCTS_DAILY_SQL = """
WITH c AS (
  SELECT strftime(arrival_ts AT TIME ZONE 'UTC', '%Y/%m/%d') AS day,
         TRY_CAST(product AS BIGINT) AS product, count(*) AS n_added
  FROM cart_events
  WHERE type = 'productAdded' AND regexp_full_match(product, '[+-]?[0-9]+')
        AND TRY_CAST(product AS BIGINT) IS NOT NULL
  GROUP BY 1, 2)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n_added DESC, product) AS INTEGER) AS rank,
       product, n_added
FROM c QUALIFY rank <= 10
"""

ARRIVAL_LAG_BY_HOUR_SQL = """
WITH r AS (
  SELECT strftime(arrival_ts AT TIME ZONE 'UTC', '%Y/%m/%d/%H') AS hour,
         (epoch_us(arrival_ts) // 1000000) - "timestamp" AS lag
  FROM cart_events)
SELECT hour, count(*) AS n_rows, count(lag) AS n_timed, min(lag) AS min_lag, max(lag) AS max_lag,
       count(*) FILTER (WHERE lag > 3600) AS n_late, count(*) FILTER (WHERE lag < 0) AS n_ahead
FROM r GROUP BY hour
"""

CART_FRAGMENT_REPORT_SQL = """
WITH h AS (
  SELECT cart, strftime(arrival_ts AT TIME ZONE 'UTC', '%Y/%m/%d/%H') AS hour
  FROM cart_events WHERE type IS NOT NULL AND cart IS NOT NULL)
SELECT cart, CAST(count(DISTINCT hour) AS INTEGER) AS n_hours, min(hour) AS first_hour,
       max(hour) AS last_hour, count(*) AS n_rows
FROM h GROUP BY cart HAVING count(DISTINCT hour) >= 2
"""

HOURLY_EVENT_TYPE_COUNTS_SQL = """
SELECT strftime(arrival_ts AT TIME ZONE 'UTC', '%Y/%m/%d/%H') AS hour, type,
       count(*) AS n_rows, count(DISTINCT cart) AS n_carts
FROM cart_events GROUP BY 1, 2
"""


def product_abandonment_lift(events: DataFrame) -> DataFrame:
    """Per product: final baskets holding it, how many were discarded, and the lift.

    A basket is one purchase or discard event; a product counts once per
    basket. ``lift`` is the product's discard share over the discard share of
    all baskets, so values above 1 mark products of abandoned carts.
    """
    baskets = (events.where(F.col("type").isin(BUY, DISCARD))
               .select((F.col("type") == F.lit(DISCARD)).alias("discarded"),
                       F.array_distinct(F.filter(F.transform(split_ids("productlist"),
                                                             lambda p: base10_long(p)),
                                                 lambda p: p.isNotNull())).alias("ids")))
    # The overall discard share is one pair of numbers, computed first and
    # applied as literals (no join against a one-row table).
    n_all, n_all_discarded = baskets.agg(F.count(F.lit(1)), F.count_if("discarded")).first()
    per_product = (baskets.select("discarded", F.explode("ids").alias("product"))
                   .groupBy("product")
                   .agg(F.count(F.lit(1)).alias("n_baskets"),
                        F.count_if("discarded").alias("n_discarded")))
    share = F.col("n_discarded") / F.col("n_baskets")
    lift = share / F.lit(n_all_discarded / n_all) if n_all and n_all_discarded else F.lit(None)
    return per_product.select("product", "n_baskets", "n_discarded", share.alias("discard_share"),
                              lift.cast("double").alias("lift"))


def customer_outcome_trend(events: DataFrame, days: int = 7) -> DataFrame:
    """Per customer and arrival day: carts, carts bought, and the share bought over ``days`` days.

    The running window covers the customer's active days within the last
    ``days`` calendar days, so each customer partition holds one row per day.
    """
    per_cart = (_typed_carts(events)
                .groupBy("customer", day_key().alias("day"), "cart")
                .agg(F.bool_or(is_type(BUY)).alias("bought")))
    per_day = per_cart.groupBy("customer", "day").agg(
        F.count(F.lit(1)).alias("n_carts"), F.count_if("bought").alias("n_bought"))
    day_number = F.datediff(F.to_date("day", "yyyy/MM/dd"), F.lit("1970-01-01").cast("date"))
    w = (Window.partitionBy("customer").orderBy(day_number)
         .rangeBetween(-(days - 1), 0))
    return per_day.select(
        "customer", "day", "n_carts", "n_bought",
        (F.sum("n_bought").over(w) / F.sum("n_carts").over(w)).alias("bought_share_7d"))


PRODUCT_ABANDONMENT_LIFT_SQL = """
WITH b AS (
  SELECT type = 'cartDiscard' AS discarded,
         list_distinct(list_filter(list_transform(
             list_filter(string_split(productlist, '-'), lambda x: x <> ''),
             lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS BIGINT) END),
           lambda v: v IS NOT NULL)) AS ids
  FROM cart_events WHERE type IN ('cartBuy', 'cartDiscard')),
o AS (SELECT count(*) AS n_all, count(*) FILTER (WHERE discarded) AS n_d FROM b),
p AS (
  SELECT product, count(*) AS n_baskets, count(*) FILTER (WHERE discarded) AS n_discarded
  FROM (SELECT discarded, unnest(ids) AS product FROM b) GROUP BY product)
SELECT product, n_baskets, n_discarded, n_discarded / n_baskets AS discard_share,
       CASE WHEN n_d > 0 THEN (n_discarded / n_baskets) / (n_d / n_all) END AS lift
FROM p, o
"""

CUSTOMER_OUTCOME_TREND_SQL = """
WITH c AS (
  SELECT customer, strftime(arrival_ts AT TIME ZONE 'UTC', '%Y/%m/%d') AS day, cart,
         bool_or(type = 'cartBuy') AS bought
  FROM cart_events WHERE type IS NOT NULL AND cart IS NOT NULL GROUP BY 1, 2, 3),
d AS (
  SELECT customer, day, count(*) AS n_carts, count(*) FILTER (WHERE bought) AS n_bought
  FROM c GROUP BY 1, 2)
SELECT customer, day, n_carts, n_bought,
       sum(n_bought) OVER w / sum(n_carts) OVER w AS bought_share_7d
FROM d
WINDOW w AS (PARTITION BY customer ORDER BY CAST(strptime(day, '%Y/%m/%d') AS DATE)
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""
