"""Data-quality operators over the event archive: de-duplication and rule checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlytics.schemas import ADDED, BUY, DISCARD, EVENT_TYPES, RECORD_FIELDS, REMOVED

# Plausible event times: epoch seconds of 2000-01-01T00:00:00Z through 2099-12-31T23:59:59Z.
TIMESTAMP_MIN, TIMESTAMP_MAX = 946684800, 4102444799
# Rows that one task de-duplicates: a few hundred megabytes of groups.
RECORDS_PER_TASK = 1_000_000


def dedupe_cart_events(events: DataFrame) -> DataFrame:
    """One row per distinct six-field record, keeping its earliest delivery.

    Re-deliveries (same seq) and client resends (new seq, same content) both
    collapse; ``n_copies`` counts them. Rows with all six fields null
    (unreadable lines) are dropped. Nearly all records are distinct, so a task
    keeps a group for almost every row it reads: rows are dealt by their content
    to as many tasks as keep about ``RECORDS_PER_TASK`` rows each.
    """
    tasks = max(events.sparkSession.sparkContext.defaultParallelism, -(-events.count() // RECORDS_PER_TASK))
    readable = events.where(F.coalesce(*[F.col(c).cast("string") for c in RECORD_FIELDS]).isNotNull())
    # Rows sharing a seq are identical, so the arrival of the smallest seq is exact.
    # Both aggregates keep fixed-width buffers, so Spark hash-aggregates them.
    return (readable.repartition(tasks, *RECORD_FIELDS).groupBy(*RECORD_FIELDS)
            .agg(F.min("seq").alias("seq"), F.min_by("arrival_ts", "seq").alias("arrival_ts"),
                 F.count(F.lit(1)).alias("n_copies"))
            .select(*RECORD_FIELDS, "seq", "arrival_ts", "n_copies"))


_DIGITS = r"^[0-9]+\z"
# A fault in a list of ids joined by "-". Searching for one keeps long lists off the regex stack.
_LIST_FAULT = r"[^0-9-]|^-|-\z|--"


def broken_rules() -> Column:
    """Array of the names of the record rules a row breaks (empty when none)."""
    t = F.col("type")
    ts = F.col("timestamp")
    checks = [
        ("null_type", t.isNull()),
        ("unknown_type", t.isNotNull() & ~t.isin(*EVENT_TYPES)),
        ("null_timestamp", ts.isNull()),
        ("timestamp_range", ts.isNotNull() & ~ts.between(TIMESTAMP_MIN, TIMESTAMP_MAX)),
        ("null_customer", F.col("customer").isNull()),
        ("null_cart", F.col("cart").isNull()),
        ("bad_product", t.isin(ADDED, REMOVED)
         & (F.col("product").isNull() | ~F.col("product").rlike(_DIGITS))),
        ("bad_productlist", t.isin(BUY, DISCARD)
         & (F.col("productlist").isNull()
            | ((F.col("productlist") != "") & F.col("productlist").rlike(_LIST_FAULT)))),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                    lambda x: x.isNotNull())


def cart_anomaly_report(events: DataFrame) -> DataFrame:
    """Carts whose typed rows break the one-cart shape: several customer ids,
    several purchase/discard events, or no login or more than one.

    Counted per (cart, customer) first and then per cart, so a cart with very
    many rows is combined map-side at both levels.
    """
    per_customer = (events.where(F.col("type").isNotNull() & F.col("cart").isNotNull())
                    .groupBy("cart", "customer")
                    .agg(F.count_if(F.col("type") == "login").alias("logins"),
                         F.count_if(F.col("type").isin(BUY, DISCARD)).alias("terminal")))
    per_cart = per_customer.groupBy("cart").agg(
        F.count("customer").alias("n_customers"),
        F.sum("logins").alias("n_logins"),
        F.sum("terminal").alias("n_terminal"))
    return per_cart.where((F.col("n_customers") > 1) | (F.col("n_logins") != 1)
                          | (F.col("n_terminal") > 1))


def validate_cart_events(events: DataFrame) -> DataFrame:
    """One row per (event row, broken rule); rows that break nothing give none."""
    return (events.select("seq", "arrival_ts", F.explode(broken_rules()).alias("rule")))


def split_valid_rows(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, quarantined rows with their broken rules)."""
    checked = events.withColumn("rules", broken_rules())
    clean = checked.where(F.size("rules") == 0).drop("rules")
    quarantined = checked.where(F.size("rules") > 0)
    return clean, quarantined


# DuckDB statements of the quality operators, used to test them.
DEDUPE_CART_EVENTS_SQL = """
SELECT type, "timestamp", customer, cart, product, productlist,
       min(seq) AS seq, arg_min(arrival_ts, seq) AS arrival_ts, count(*) AS n_copies
FROM cart_events
WHERE NOT (type IS NULL AND "timestamp" IS NULL AND customer IS NULL AND cart IS NULL
           AND product IS NULL AND productlist IS NULL)
GROUP BY ALL
"""

VALIDATE_CART_EVENTS_SQL = """
WITH r AS (
  SELECT seq, arrival_ts, [
    CASE WHEN type IS NULL THEN 'null_type' END,
    CASE WHEN type NOT IN ('login', 'productAdded', 'productRemoved', 'cartBuy', 'cartDiscard')
         THEN 'unknown_type' END,
    CASE WHEN "timestamp" IS NULL THEN 'null_timestamp' END,
    CASE WHEN "timestamp" NOT BETWEEN 946684800 AND 4102444799 THEN 'timestamp_range' END,
    CASE WHEN customer IS NULL THEN 'null_customer' END,
    CASE WHEN cart IS NULL THEN 'null_cart' END,
    CASE WHEN type IN ('productAdded', 'productRemoved')
              AND (product IS NULL OR NOT regexp_full_match(product, '[0-9]+')) THEN 'bad_product' END,
    CASE WHEN type IN ('cartBuy', 'cartDiscard')
              AND (productlist IS NULL OR (productlist <> ''
                   AND NOT regexp_full_match(productlist, '[0-9]+(-[0-9]+)*'))) THEN 'bad_productlist' END
  ] AS rules FROM cart_events)
SELECT seq, arrival_ts, rule FROM (SELECT seq, arrival_ts, unnest(rules) AS rule FROM r)
WHERE rule IS NOT NULL
"""

CART_ANOMALY_REPORT_SQL = """
SELECT cart, count(DISTINCT customer) AS n_customers,
       count(*) FILTER (WHERE type = 'login') AS n_logins,
       count(*) FILTER (WHERE type IN ('cartBuy', 'cartDiscard')) AS n_terminal
FROM cart_events WHERE type IS NOT NULL AND cart IS NOT NULL
GROUP BY cart
HAVING count(DISTINCT customer) > 1 OR count(*) FILTER (WHERE type = 'login') <> 1
    OR count(*) FILTER (WHERE type IN ('cartBuy', 'cartDiscard')) > 1
"""
