"""Scoring requests and open carts with the saved model.

Request fields arrive as text exactly as sent. They are normalised with
built-in expressions before the model sees them: white space trimmed,
numbers accepted only as an optional sign and ASCII digits within 64 bits,
id lists split on '-' into trimmed, non-empty tokens. Anything else is
missing and handled as in training (0 or an empty list).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlytics.functions.columns import is_type
from cartlytics.ml.model import THRESHOLD, abandon_probability
from cartlytics.operators.aggregates import (
    cart_added_count, cart_customer, cart_duration_since_login, cart_products_added,
    cart_products_removed, cart_removed_count, cart_start, cart_thinking_time,
)
from cartlytics.schemas import BUY, DISCARD, LIST_INPUTS, NUMERIC_INPUTS

_SPACE = r"(?U)^\s+|\s+$"


def trimmed(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _SPACE, "")


def request_number(c: str) -> Column:
    """A request's numeric text as bigint, or null when it is not a plain integer."""
    t = trimmed(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("bigint"))


def request_ids(c: str) -> Column:
    """A request's id list normalised to 'a-b-c' (trimmed, empty tokens dropped)."""
    tokens = F.transform(F.split(F.coalesce(F.col(c), F.lit("")), "-"), lambda t: trimmed(t))
    return F.array_join(F.filter(tokens, lambda t: t != ""), "-")


def normalise_requests(requests: DataFrame) -> DataFrame:
    numbers = [request_number(c).alias(c) for c in NUMERIC_INPUTS]
    n_missing = sum((request_number(c).isNull().cast("int") for c in NUMERIC_INPUTS), F.lit(0))
    return requests.select("request_id", *numbers, *[request_ids(c).alias(c) for c in LIST_INPUTS],
                           n_missing.cast("int").alias("n_missing"))


def score_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """One row per request: probability of not bought, the decision, and missing inputs."""
    scored = abandon_probability(model, normalise_requests(requests))
    return scored.select("request_id", "p_abandon",
                         (F.col("p_abandon") >= THRESHOLD).alias("predicted"), "n_missing")


def open_cart_features(events: DataFrame) -> DataFrame:
    """Feature rows of carts that have typed rows but no purchase or discard event."""
    typed = events.where(F.col("type").isNotNull() & F.col("cart").isNotNull())
    per_cart = typed.groupBy("cart").agg(
        F.count_if(is_type(BUY) | is_type(DISCARD)).alias("n_terminal"),
        cart_customer().alias("customer"),
        cart_duration_since_login().alias("duration"),
        cart_added_count().alias("added"),
        cart_removed_count().alias("removed"),
        cart_thinking_time().alias("thinking"),
        cart_start().alias("timestamp"),
        cart_products_added().alias("productsadded"),
        cart_products_removed().alias("productsremoved"))
    return (per_cart.where(F.col("n_terminal") == 0).drop("n_terminal")
            .withColumn("productlist", F.lit("")))


def score_open_carts(model: PipelineModel, events: DataFrame) -> DataFrame:
    scored = abandon_probability(model, open_cart_features(events))
    return scored.select("cart", "p_abandon", (F.col("p_abandon") >= THRESHOLD).alias("predicted"))
