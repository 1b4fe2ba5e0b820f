"""Operators over the warehouse cart table (one row per cart per arrival hour, no key)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlytics.schemas import WAREHOUSE_COLUMNS


def customer_cart_history(rows: DataFrame) -> DataFrame:
    """Per customer (the table's distribution key): rows, carts, not bought, mean duration."""
    per_cart = (rows.groupBy("customer", "cart")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(F.col("buy") == "true").alias("nb"),
                     F.sum("duration").alias("dsum"),
                     F.count("duration").alias("dcnt"),
                     F.min("cartstarttime").alias("first")))
    out = per_cart.groupBy("customer").agg(
        F.sum("n").alias("n_rows"),
        F.count("cart").alias("n_carts"),
        F.sum("nb").alias("n_not_bought"),
        F.sum("dsum").alias("dsum"),
        F.sum("dcnt").alias("dcnt"),
        F.min("first").alias("first_start"))
    return out.select("customer", "n_rows", "n_carts", "n_not_bought",
                      F.when(F.col("dcnt") > 0, F.col("dsum") / F.col("dcnt")).alias("avg_duration"),
                      "first_start")


def warehouse_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Distinct rows that occur more than once (hours loaded twice)."""
    return (rows.groupBy(*WAREHOUSE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def repair_warehouse_duplicates(rows: DataFrame) -> DataFrame:
    """Each distinct row once; partial rows of split carts differ, so they all stay."""
    return rows.select(*WAREHOUSE_COLUMNS).dropDuplicates()


def warehouse_cart_rollup(rows: DataFrame) -> DataFrame:
    """One row per cart from its distinct partial rows: totals, purchase flag, start."""
    distinct_rows = rows.where(F.col("cart").isNotNull()).select(*WAREHOUSE_COLUMNS).dropDuplicates()
    return distinct_rows.groupBy("cart").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("customer").alias("customer"),
        F.sum("added").alias("added"),
        F.sum("removed").alias("removed"),
        F.coalesce(F.bool_or(F.col("buy") == "false"), F.lit(False)).alias("bought"),
        F.min("cartstart").alias("cartstart"),
        F.max("duration").alias("longest"))


def reconcile_warehouse_with_features(warehouse: DataFrame, features: DataFrame) -> DataFrame:
    """Carts whose warehouse rows and feature rows disagree, or that one of the tables lacks.

    Both tables are summed up in one aggregation on the cart, each into columns
    of its own, so no join is needed and repeated loads show as they are.
    """
    def tagged(rows: DataFrame, side: str, bought) -> DataFrame:
        return rows.where(F.col("cart").isNotNull()).select(
            "cart", F.lit(side).alias("side"), F.col("added").cast("bigint").alias("added"),
            F.col("removed").cast("bigint").alias("removed"), bought.alias("bought"))

    both = tagged(warehouse, "wh", F.col("buy") == "false").unionByName(tagged(features, "ft", ~F.col("buy")))

    def of(side: str) -> list:
        own = F.col("side") == side
        return [F.count_if(own).alias(f"{side}_rows"),
                F.sum(F.when(own, F.coalesce("added", F.lit(0))).otherwise(0)).alias(f"{side}_added"),
                F.sum(F.when(own, F.coalesce("removed", F.lit(0))).otherwise(0)).alias(f"{side}_removed"),
                (F.count_if(own & F.col("bought")) > 0).alias(f"{side}_bought")]

    differ = " OR ".join(["wh_rows = 0", "ft_rows = 0", *(f"wh_{c} <> ft_{c}" for c in ("added", "removed", "bought"))])
    return both.groupBy("cart").agg(*of("wh"), *of("ft")).where(differ).select(
        "cart", *(f"{side}_{c}" for c in ("rows", "added", "removed", "bought") for side in ("wh", "ft")))


# DuckDB statements of the warehouse operators, used to test them.
CUSTOMER_CART_HISTORY_SQL = """
SELECT customer, count(*) AS n_rows, count(DISTINCT cart) AS n_carts,
       count(*) FILTER (WHERE buy = 'true') AS n_not_bought,
       avg(duration) AS avg_duration, min(cartstarttime) AS first_start
FROM warehouse_carts GROUP BY customer
"""

WAREHOUSE_DUPLICATE_ROWS_SQL = """
SELECT customer, cart, duration, buy, added, removed, thinking, cartstart, cartstarttime,
       count(*) AS copies
FROM warehouse_carts GROUP BY ALL HAVING count(*) >= 2
"""

DISTINCT_WAREHOUSE_ROWS_SQL = """
SELECT DISTINCT customer, cart, duration, buy, added, removed, thinking, cartstart, cartstarttime
FROM warehouse_carts
"""

ALL_WAREHOUSE_ROWS_SQL = """
SELECT customer, cart, duration, buy, added, removed, thinking, cartstart, cartstarttime
FROM warehouse_carts
"""

WAREHOUSE_CART_ROLLUP_SQL = """
WITH d AS (
  SELECT DISTINCT customer, cart, duration, buy, added, removed, thinking, cartstart, cartstarttime
  FROM warehouse_carts WHERE cart IS NOT NULL)
SELECT cart, count(*) AS n_rows, max(customer) AS customer, CAST(sum(added) AS BIGINT) AS added,
       CAST(sum(removed) AS BIGINT) AS removed, coalesce(bool_or(buy = 'false'), false) AS bought,
       min(cartstart) AS cartstart, max(duration) AS longest
FROM d GROUP BY cart
"""

RECONCILE_WAREHOUSE_WITH_FEATURES_SQL = """
WITH w AS (
  SELECT cart, count(*) AS wh_rows, sum(added) AS wh_added, sum(removed) AS wh_removed, bool_or(buy = 'false') AS wh_bought
  FROM warehouse_carts WHERE cart IS NOT NULL GROUP BY 1),
f AS (
  SELECT cart, count(*) AS ft_rows, sum(added) AS ft_added, sum(removed) AS ft_removed, bool_or(NOT buy) AS ft_bought
  FROM feature_history WHERE cart IS NOT NULL GROUP BY 1),
j AS (
  SELECT cart, coalesce(wh_rows, 0) AS wh_rows, coalesce(ft_rows, 0) AS ft_rows,
         CAST(coalesce(wh_added, 0) AS BIGINT) AS wh_added, CAST(coalesce(ft_added, 0) AS BIGINT) AS ft_added,
         CAST(coalesce(wh_removed, 0) AS BIGINT) AS wh_removed, CAST(coalesce(ft_removed, 0) AS BIGINT) AS ft_removed,
         coalesce(wh_bought, false) AS wh_bought, coalesce(ft_bought, false) AS ft_bought
  FROM w FULL JOIN f USING (cart))
SELECT * FROM j
WHERE wh_rows = 0 OR ft_rows = 0 OR wh_added <> ft_added OR wh_removed <> ft_removed OR wh_bought <> ft_bought
"""
