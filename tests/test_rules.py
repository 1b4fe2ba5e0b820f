"""Cart rules and quality operators: literal results on the golden log, and laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartlytics.operators import quality
from cartlytics.tables import cart_events
from tests.fixtures import ARRIVAL, events, golden_events


def test_dedupe_laws(spark, tables):
    ev = cart_events(spark, tables)
    out = quality.dedupe_cart_events(ev)
    kept = ev.where(F.coalesce(*[F.col(c).cast("string") for c in
                                 ["type", "timestamp", "customer", "cart", "product", "productlist"]])
                    .isNotNull()).count()
    assert out.agg(F.sum("n_copies")).collect()[0][0] == kept
    again = quality.dedupe_cart_events(out.drop("n_copies"))
    assert again.where("n_copies > 1").count() == 0
    assert again.count() == out.count()


def test_validate_lists_every_broken_rule(spark):
    # Made-up rows, each broken on purpose: all nulls, a non-numeric product,
    # a millisecond timestamp with a malformed list, and a type in the wrong case.
    rows = [(None, None, None, None, None, None, 1, ARRIVAL),
            ("productAdded", 1717000000, 1, 1, "12a", "", 2, ARRIVAL),
            ("cartBuy", 17170000000000, 1, 1, "0", "1--2", 3, ARRIVAL),
            ("Login", 1717000000, 1, 1, "0", "", 4, ARRIVAL),
            ("login", 1717000000, 1, 1, "0", "", 5, ARRIVAL)]
    got = sorted((r["seq"], r["rule"]) for r in quality.validate_cart_events(events(spark, rows)).collect())
    assert got == [(1, "null_cart"), (1, "null_customer"), (1, "null_timestamp"), (1, "null_type"),
                   (2, "bad_product"), (3, "bad_productlist"), (3, "timestamp_range"),
                   (4, "unknown_type")]


def test_added_minus_removed_is_the_basket_size_on_complete_carts(spark):
    g = golden_events(spark)
    from cartlytics.operators.aggregates import cart_features
    feats = {r["cart"]: r for r in cart_features(g).collect()}
    for cart in (1, 2):
        f = feats[cart]
        assert f["added"] - f["removed"] == len(f["productlist"].split("-"))


def test_dedupe_deals_rows_to_more_tasks_as_they_grow(spark, tables, monkeypatch):
    events = cart_events(spark, tables)
    monkeypatch.setattr(quality, "RECORDS_PER_TASK", 100)
    found = quality.dedupe_cart_events(events)
    assert found.rdd.getNumPartitions() >= events.count() // 100
