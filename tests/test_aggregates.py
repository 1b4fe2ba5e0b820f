"""Per-cart reductions on the golden log and against DuckDB over the dirty tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cartlytics.operators import aggregates, filters
from cartlytics.tables import cart_events
from tests.conftest import data_dir
from tests.fixtures import BIG, golden_events
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def golden(spark):
    return golden_events(spark)


def by_cart(df):
    return {r["cart"]: r.asDict() for r in df.collect()}


def test_scan_reads_every_line_and_filter_keeps_typed(golden):
    assert golden.count() == 17
    assert filters.typed_events(golden).count() == 15


def test_golden_summary(golden):
    got = by_cart(aggregates.cart_summary(golden))
    assert set(got) == {1, 2, 3, BIG}
    assert got[1] == dict(customer=7, cart=1, duration=170, buy=False, added=2, removed=1,
                          thinking=40, cartstart=1000)
    assert got[2] == dict(customer=8, cart=2, duration=40, buy=True, added=3, removed=1,
                          thinking=0, cartstart=2000)
    assert got[3] == dict(customer=9, cart=3, duration=5, buy=True, added=0, removed=0,
                          thinking=None, cartstart=3000)
    assert got[BIG] == dict(customer=2, cart=BIG, duration=20, buy=True, added=1, removed=1,
                            thinking=20, cartstart=None)


def test_golden_features(golden):
    got = by_cart(aggregates.cart_features(golden))
    assert got[1]["duration"] == 70
    assert (got[1]["productsadded"], got[1]["productsremoved"], got[1]["productlist"]) == \
        ("9500-10200", "9500", "10200")
    assert (got[2]["productsadded"], got[2]["productsremoved"], got[2]["productlist"]) == \
        ("8000-8999-8000", "8000", "8999-8000")
    assert (got[3]["productsadded"], got[3]["productsremoved"], got[3]["productlist"]) == ("", "", "")
    assert got[BIG]["duration"] is None and got[BIG]["timestamp"] is None
    assert got[BIG]["productsadded"] == "9000" and got[BIG]["productlist"] == ""


def test_event_lists_are_ordered(golden):
    lists = by_cart(aggregates.cart_event_lists(golden))
    types = [e["type"] for e in lists[1]["events"]]
    assert types == ["cartBuy", "login", "productAdded", "productAdded", "productRemoved"]
    assert lists[2]["n_events"] == 6


def test_row_order_does_not_matter(spark, golden):
    a = aggregates.cart_features(golden).collect()
    b = aggregates.cart_features(golden.orderBy(F.rand(7)).repartition(5)).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


@pytest.mark.parametrize("reduce", [aggregates.cart_summary, aggregates.cart_features])
def test_reduction_plans_have_one_shuffle_and_no_python(spark, tables, reduce):
    plan = reduce(cart_events(spark, tables))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "BatchEvalPython" not in plan


def test_warehouse_typing_narrows_and_derives_start(spark):
    df = spark.createDataFrame([(1, 5, 3_000_000_000, True, 1, 0, 2, 1717373055)],
                               "customer int, cart bigint, duration bigint, buy boolean, added bigint, "
                               "removed bigint, thinking bigint, cartstart bigint")
    row = aggregates.to_warehouse_rows(df).collect()[0]
    assert row["duration"] is None and row["buy"] == "true"
    assert row["cartstarttime"].isoformat().startswith("2024-06-03T00:04:15")


ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("folder", [data_dir("sf0.001"), ODD])
def test_reductions_match_oracle(spark, folder):
    if not os.path.isdir(folder):
        pytest.skip("no dirty copy of the tables")
    con = duck(folder)
    ev = cart_events(spark, folder)
    assert_same(aggregates.cart_summary(ev), con, aggregates.CART_SUMMARY_SQL)
    assert_same(aggregates.cart_features(ev), con, aggregates.CART_FEATURES_SQL)
    assert_same(aggregates.cart_event_lists(ev), con, aggregates.CART_EVENT_LISTS_SQL)
