"""Per-cart measures and the two cart reductions (hourly summary, daily features).

Each measure is a ``Column`` aggregate, so a reduction is one ``groupBy().agg()``
with a single shuffle on its keys. The summary's measures are all algebraic
(max, min, count), so Spark combines them map-side and a cart holding a large
share of the rows costs no more than others after the partial aggregate. The
feature reduction also gathers three ordered id lists, which are as long as the
cart's own activity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlytics.functions.columns import as_int, epoch_to_timestamp, is_type, join_in_order
from cartlytics.operators.filters import typed_events
from cartlytics.schemas import ADDED, BUY, DISCARD, LOGIN, REMOVED


def _ts() -> Column:
    return F.col("timestamp")


def cart_customer() -> Column:
    """Largest customer id among the cart's events."""
    return F.max("customer")


def latest_time() -> Column:
    return F.max(_ts())


def cart_duration_span() -> Column:
    """Seconds from the earliest to the latest event of any type."""
    return F.try_subtract(F.max(_ts()), F.min(_ts()))


def cart_duration_since_login() -> Column:
    """Seconds from the earliest login to the latest event; null without a login."""
    return F.try_subtract(F.max(_ts()), F.min(F.when(is_type(LOGIN), _ts())))


def cart_not_bought() -> Column:
    """True when the cart has no purchase event (the table's ``buy`` column)."""
    return F.count_if(is_type(BUY)) == 0


def cart_added_count() -> Column:
    return F.count_if(is_type(ADDED))


def cart_removed_count() -> Column:
    return F.count_if(is_type(REMOVED))


def cart_thinking_time() -> Column:
    """Seconds from the latest add to the latest event; null without an add."""
    return F.try_subtract(F.max(_ts()), F.max(F.when(is_type(ADDED), _ts())))


def cart_start() -> Column:
    """Earliest login time; null without a login."""
    return F.min(F.when(is_type(LOGIN), _ts()))


def cart_products_added() -> Column:
    return join_in_order("product", is_type(ADDED))


def cart_products_removed() -> Column:
    return join_in_order("product", is_type(REMOVED))


def cart_product_list() -> Column:
    return join_in_order("productlist", is_type(BUY) | is_type(DISCARD))


def summary_measures() -> list[Column]:
    return [
        cart_customer().alias("customer"),
        cart_duration_span().alias("duration"),
        cart_not_bought().alias("buy"),
        cart_added_count().alias("added"),
        cart_removed_count().alias("removed"),
        cart_thinking_time().alias("thinking"),
        cart_start().alias("cartstart"),
    ]


SUMMARY_COLUMNS = ["customer", "cart", "duration", "buy", "added", "removed", "thinking", "cartstart"]


def cart_summary(events: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One summary row per cart (per extra key, e.g. an arrival slice).

    Rows with a null type are dropped first; a null cart is one group.
    """
    keys = keys or []
    return (typed_events(events)
            .groupBy(*keys, "cart").agg(*summary_measures())
            .select(*keys, *SUMMARY_COLUMNS))


def cart_ordered_lists() -> Column:
    """Aggregate: one sorted list holding the cart's added ids, removed ids and
    final lists, tagged 0, 1 and 2. Each row feeds at most one of the three
    lists, so one buffer and one sort serve all of them."""
    kind = (F.when(is_type(ADDED), F.lit(0)).when(is_type(REMOVED), F.lit(1))
            .when(is_type(BUY) | is_type(DISCARD), F.lit(2)))
    value = F.when(kind < 2, F.col("product")).otherwise(F.col("productlist"))
    item = F.struct(kind.alias("k"), _ts().isNull().alias("ts_null"), _ts().alias("ts"),
                    F.col("seq").alias("seq"), value.alias("v"))
    return F.array_sort(F.collect_list(F.when(kind.isNotNull() & value.isNotNull(), item)))


def joined_part(lists: Column, kind: int) -> Column:
    """The values of one tag of ``cart_ordered_lists`` joined by '-' ('' when none)."""
    picked = F.filter(lists, lambda x: x["k"] == F.lit(kind))
    return F.coalesce(F.array_join(F.transform(picked, lambda x: x["v"]), "-"), F.lit(""))


def feature_measures() -> list[Column]:
    return [
        cart_customer().alias("customer"),
        cart_duration_since_login().alias("duration"),
        cart_not_bought().alias("buy"),
        cart_added_count().alias("added"),
        cart_removed_count().alias("removed"),
        cart_thinking_time().alias("thinking"),
        cart_ordered_lists().alias("_lists"),
        cart_start().alias("timestamp"),
    ]


FEATURE_OUTPUT = ["customer", "cart", "duration", "buy", "added", "removed", "thinking",
                  "productsadded", "productsremoved", "productlist", "timestamp"]


def cart_features(events: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One ML feature row per cart (per extra key, e.g. an arrival day)."""
    keys = keys or []
    lists = F.col("_lists")
    return (typed_events(events)
            .groupBy(*keys, "cart").agg(*feature_measures())
            .withColumn("productsadded", joined_part(lists, 0))
            .withColumn("productsremoved", joined_part(lists, 1))
            .withColumn("productlist", joined_part(lists, 2))
            .select(*keys, *FEATURE_OUTPUT))


def to_warehouse_rows(summary: DataFrame) -> DataFrame:
    """Apply the warehouse table's types to summary rows.

    Counts and durations become int (null when they do not fit in 32 bits),
    ``buy`` becomes the text 'true'/'false' and ``cartstarttime`` is derived
    from ``cartstart``. Extra columns (such as ``slice``) are kept at the end.
    """
    extra = [c for c in summary.columns if c not in SUMMARY_COLUMNS]
    return summary.select(
        F.col("customer").cast("int").alias("customer"),
        F.col("cart").cast("bigint").alias("cart"),
        as_int("duration").alias("duration"),
        F.when(F.col("buy"), F.lit("true")).when(~F.col("buy"), F.lit("false")).alias("buy"),
        as_int("added").alias("added"),
        as_int("removed").alias("removed"),
        as_int("thinking").alias("thinking"),
        F.col("cartstart").cast("bigint").alias("cartstart"),
        epoch_to_timestamp("cartstart").alias("cartstarttime"),
        *extra,
    )


EVENT_ELEMENT = ["type", "timestamp", "customer", "product", "productlist", "seq", "arrival_ts"]


def cart_event_lists(events: DataFrame) -> DataFrame:
    """Each cart's typed events as one list ordered by (timestamp nulls last, seq).

    This nested form is the grouped relation both cart reductions start from;
    the reductions themselves never build it, they aggregate columns directly.
    """
    sort_item = F.struct(
        _ts().isNull().alias("k0"), _ts().alias("k1"), F.col("seq").alias("k2"),
        F.struct(*[F.col(c) for c in EVENT_ELEMENT]).alias("e"))
    return (typed_events(events)
            .groupBy("cart")
            .agg(F.array_sort(F.collect_list(sort_item)).alias("items"))
            .select("cart",
                    F.transform("items", lambda s: s["e"]).alias("events"),
                    F.size("items").cast("bigint").alias("n_events")))


# DuckDB statement of the per-cart summary, used to test ``cart_summary``.
CART_SUMMARY_SQL = """
SELECT max(customer) AS customer, cart,
       max("timestamp") - min("timestamp") AS duration,
       count(*) FILTER (WHERE type = 'cartBuy') = 0 AS buy,
       count(*) FILTER (WHERE type = 'productAdded') AS added,
       count(*) FILTER (WHERE type = 'productRemoved') AS removed,
       max("timestamp") - max("timestamp") FILTER (WHERE type = 'productAdded') AS thinking,
       min("timestamp") FILTER (WHERE type = 'login') AS cartstart
FROM cart_events WHERE type IS NOT NULL GROUP BY cart
"""

# DuckDB statement of the per-cart ML features, used to test ``cart_features``.
CART_FEATURES_SQL = """
SELECT max(customer) AS customer, cart,
       max("timestamp") - min("timestamp") FILTER (WHERE type = 'login') AS duration,
       count(*) FILTER (WHERE type = 'cartBuy') = 0 AS buy,
       count(*) FILTER (WHERE type = 'productAdded') AS added,
       count(*) FILTER (WHERE type = 'productRemoved') AS removed,
       max("timestamp") - max("timestamp") FILTER (WHERE type = 'productAdded') AS thinking,
       coalesce(string_agg(product, '-' ORDER BY "timestamp" NULLS LAST, seq, product)
                FILTER (WHERE type = 'productAdded' AND product IS NOT NULL), '') AS productsadded,
       coalesce(string_agg(product, '-' ORDER BY "timestamp" NULLS LAST, seq, product)
                FILTER (WHERE type = 'productRemoved' AND product IS NOT NULL), '') AS productsremoved,
       coalesce(string_agg(productlist, '-' ORDER BY "timestamp" NULLS LAST, seq, productlist)
                FILTER (WHERE type IN ('cartBuy', 'cartDiscard') AND productlist IS NOT NULL), '')
           AS productlist,
       min("timestamp") FILTER (WHERE type = 'login') AS "timestamp"
FROM cart_events WHERE type IS NOT NULL GROUP BY cart
"""

# DuckDB statement of the per-cart event lists, used to test ``cart_event_lists``.
CART_EVENT_LISTS_SQL = """
SELECT cart,
       list(struct_pack(type := type, "timestamp" := "timestamp", customer := customer,
                        product := product, productlist := productlist, seq := seq,
                        arrival_ts := arrival_ts)
            ORDER BY "timestamp" NULLS LAST, seq) AS events,
       count(*) AS n_events
FROM cart_events WHERE type IS NOT NULL GROUP BY cart
"""
