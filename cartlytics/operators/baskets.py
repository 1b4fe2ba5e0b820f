"""What customers buy together, and what they leave behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlytics.functions.columns import base10_long, is_type, split_ids
from cartlytics.schemas import ADDED, BUY, REMOVED

COMPANIONS = 10
# Products of a basket that one row pairs with as many others. Larger baskets
# are cut into such blocks, whose pairs are spread over tasks.
BLOCK = 256
# What became of a product in a cart. The largest state of its products tells whether a cart was bought.
TAKEN_OUT, IN_CART, IN_PURCHASE = 0, 1, 2


def bought_products(events: DataFrame) -> DataFrame:
    """Columns cart, product: the distinct ids in the lists of each cart's purchases."""
    return (events.where(is_type(BUY) & F.col("cart").isNotNull())
            .select("cart", F.explode(split_ids("productlist")).alias("piece"))
            .select("cart", base10_long("piece").alias("product"))
            .where(F.col("product").isNotNull()).distinct())


def _pairs(baskets: DataFrame, block: int) -> DataFrame:
    """Columns a, b (a < b): one row per pair of products in a basket (``products``, sorted)."""
    small = baskets.where(F.size("products") <= block).select(
        F.col("products").alias("one"), F.col("products").alias("other"))
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size("products") - 1) / block).cast("int")),
                         lambda i: F.slice("products", i * block + 1, F.lit(block)))
    large = (baskets.where(F.size("products") > block).select("cart", blocks.alias("blocks"))
             .select("cart", "blocks", F.posexplode("blocks").alias("i", "one"))
             .select("cart", "i", "one", F.posexplode(F.slice("blocks", F.col("i") + 1, F.size("blocks"))).alias("j", "other"))
             .repartition("cart", "i", "j").select("one", "other"))
    return (small.unionByName(large).select(F.explode("one").alias("a"), "other")
            .select("a", F.explode("other").alias("b")).where("a < b"))


def also_bought_products(events: DataFrame, companions: int = COMPANIONS, block: int = BLOCK) -> DataFrame:
    """For each product, the others most often bought in the same cart, ranked.

    Pairs are counted once, smaller id first, and combined map-side; a
    product's ten best are picked before its list is shuffled.
    """
    products = bought_products(events)
    sizes = products.groupBy("product").agg(F.count(F.lit(1)).alias("n_product"))
    baskets = products.groupBy("cart").agg(F.array_sort(F.collect_list("product")).alias("products"))
    counts = _pairs(baskets, block).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_together"))
    both = counts.select(F.explode(F.array(F.struct(F.col("a").alias("product"), F.col("b").alias("companion")),
                                           F.struct(F.col("b").alias("product"), F.col("a").alias("companion")))).alias("p"),
                         "n_together").select("p.*", "n_together")
    rank = F.row_number().over(Window.partitionBy("product").orderBy(F.col("n_together").desc(), "companion"))
    return (both.withColumn("rank", rank).where(F.col("rank") <= companions).join(sizes, "product")
            .select("product", "rank", "companion", "n_together", "n_product",
                    (F.col("n_together") / F.col("n_product")).alias("share")))


def cart_recovery_list(events: DataFrame) -> DataFrame:
    """Per customer, products left in carts never bought and not purchased since.

    Whether a product was bought later follows from the customer's latest
    purchase of it alone, so carts meet purchases on (customer, product) and an
    account that very many people share is spread over its products. Each
    product of a cart keeps one state and one time, which both sides need: so
    they share one scan and the shuffles up to the carts.
    """
    pieces = (F.when(F.col("type").isin(ADDED, REMOVED), F.array(base10_long("product")))
              .when(is_type(BUY), F.transform(split_ids("productlist"), lambda p: base10_long(p))))
    time = F.col("timestamp")
    bought = F.col("bought") == 1
    facts = (events.where(F.col("type").isNotNull() & F.col("cart").isNotNull())
             .select("cart", "type", "customer", "timestamp",
                     F.explode_outer(F.filter(pieces, lambda p: p.isNotNull())).alias("product"))
             .groupBy("cart", "product")
             .agg(F.max("customer").alias("customer"), F.max(is_type(BUY).cast("int")).alias("bought"),
                  F.sum(is_type(ADDED).cast("int") - is_type(REMOVED).cast("int")).alias("present"),
                  F.max(F.when(is_type(ADDED), time)).alias("last_added"),
                  F.max(F.when(is_type(BUY), time)).alias("last_bought"))
             .select("cart", "product", "customer",
                     F.when(bought, IN_PURCHASE).when(F.col("present") > 0, IN_CART).otherwise(TAKEN_OUT).alias("state"),
                     F.when(bought, F.col("last_bought")).when(F.col("present") > 0, F.col("last_added")).alias("time")))
    whole_cart = Window.partitionBy("cart")
    facts = (facts.withColumns({"customer": F.max("customer").over(whole_cart), "cart_state": F.max("state").over(whole_cart)})
             .where(F.col("customer").isNotNull() & F.col("product").isNotNull()))
    left = (facts.where((F.col("cart_state") != IN_PURCHASE) & (F.col("state") == IN_CART))
            .select("customer", "product", F.col("time").alias("last_added")))
    since = (facts.where((F.col("state") == IN_PURCHASE) & F.col("time").isNotNull())
             .groupBy("customer", "product").agg(F.max("time").alias("last_bought")))
    bought_since = F.coalesce(F.col("last_bought") > F.col("last_added"), F.lit(False))
    return (left.join(since, ["customer", "product"], "left").where(~bought_since)
            .groupBy("customer", "product")
            .agg(F.count(F.lit(1)).alias("n_carts"), F.max("last_added").alias("last_added")))


# DuckDB statements of both lists, used to test them.
_ID = "CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+') THEN TRY_CAST({0} AS BIGINT) END"

ALSO_BOUGHT_PRODUCTS_SQL = f"""
WITH pieces AS (
  SELECT cart, unnest(string_split(productlist, '-')) AS piece FROM cart_events
  WHERE type = 'cartBuy' AND cart IS NOT NULL),
b AS (SELECT DISTINCT cart, {_ID.format('piece')} AS product FROM pieces WHERE {_ID.format('piece')} IS NOT NULL),
n AS (SELECT product, count(*) AS n_product FROM b GROUP BY 1),
t AS (
  SELECT x.product, y.product AS companion, count(*) AS n_together
  FROM b x JOIN b y ON x.cart = y.cart AND x.product <> y.product GROUP BY 1, 2)
SELECT product, CAST(row_number() OVER (PARTITION BY product ORDER BY n_together DESC, companion) AS INTEGER) AS rank,
       companion, n_together, n_product, n_together / n_product AS share
FROM t JOIN n USING (product) QUALIFY rank <= 10
"""

CART_RECOVERY_LIST_SQL = f"""
WITH e AS (SELECT * FROM cart_events WHERE type IS NOT NULL AND cart IS NOT NULL),
c AS (SELECT cart, max(customer) AS customer, count(*) FILTER (WHERE type = 'cartBuy') AS buys FROM e GROUP BY 1),
l AS (
  SELECT cart, {_ID.format('product')} AS product, max("timestamp") FILTER (WHERE type = 'productAdded') AS last_added
  FROM e WHERE type IN ('productAdded', 'productRemoved') GROUP BY 1, 2
  HAVING count(*) FILTER (WHERE type = 'productAdded') > count(*) FILTER (WHERE type = 'productRemoved')),
u AS (SELECT cart, "timestamp" AS t, unnest(string_split(productlist, '-')) AS piece FROM e WHERE type = 'cartBuy'),
p AS (SELECT customer, {_ID.format('piece')} AS product, max(t) AS last_bought FROM u JOIN c USING (cart) GROUP BY 1, 2)
SELECT c.customer, l.product, count(*) AS n_carts, max(last_added) AS last_added
FROM l JOIN c USING (cart) LEFT JOIN p ON p.customer = c.customer AND p.product = l.product
WHERE buys = 0 AND c.customer IS NOT NULL AND l.product IS NOT NULL
      AND NOT coalesce(last_bought > last_added, false)
GROUP BY 1, 2
"""
