"""Baskets, recovery list, session gaps, late rows and the warehouse reconciliation."""

from __future__ import annotations

import itertools
import os
import tempfile
from collections import Counter

import pytest

from cartlytics.operators import baskets, timing, warehouse
from cartlytics.plans import batch
from tests.conftest import data_dir
from tests.fixtures import at, events
from tests.oracle import assert_same, duck

STATEMENTS = {
    batch.run_also_bought_products: baskets.ALSO_BOUGHT_PRODUCTS_SQL,
    batch.run_cart_recovery_list: baskets.CART_RECOVERY_LIST_SQL,
    batch.run_cart_session_gaps: timing.CART_SESSION_GAPS_SQL,
    batch.run_late_rows_recovered_by_backfill: timing.LATE_ROWS_RECOVERED_SQL,
    batch.run_reconcile_warehouse_with_features: warehouse.RECONCILE_WAREHOUSE_WITH_FEATURES_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_job_matches_its_statement(spark, job, scale):
    if not os.path.isdir(data_dir(scale)):
        pytest.skip(f"no tables at {scale}")
    assert_same(job(spark, data_dir(scale)), duck(data_dir(scale)), STATEMENTS[job])


def test_a_basket_of_thousands_counts_in_full(spark):
    # Made-up purchases: one very large basket beside small ones; blocks of 100 cut it up.
    lists = {1: range(2000, 3500), 2: (2000, 2001), 3: (2001, 3499), 4: (7,)}
    rows = [("cartBuy", 1, 1, cart, "0", "-".join(map(str, ids)), cart, at(1)) for cart, ids in lists.items()]
    found = baskets.also_bought_products(events(spark, rows), companions=3, block=100).collect()
    together = Counter(itertools.chain.from_iterable(itertools.permutations(sorted(set(ids)), 2) for ids in lists.values()))
    best = {}
    for (product, companion), n in together.items():
        best.setdefault(product, []).append((-n, companion))
    assert {(r["product"], r["rank"], r["companion"], r["n_together"]) for r in found} == {
        (p, i, c, -n) for p, others in best.items() for i, (n, c) in enumerate(sorted(others)[:3], 1)}


def test_recovery_list_of_odd_carts(spark):
    # Made-up events (type, timestamp, customer, cart, product, productlist).
    log = [
        ("productAdded", 10, 1, 1, "5", None), ("productAdded", 12, None, 1, "6", None), ("productRemoved", 13, 1, 1, "6", None),
        ("productAdded", None, 1, 2, "5", None), ("productAdded", 30, 1, 2, "7", None), ("productAdded", 30, 1, 2, "7", None),
        ("productRemoved", 31, 1, 2, "7", None), ("productAdded", 32, 1, 2, "x", None),
        ("cartBuy", 20, 1, 3, "0", "5-7-x"), ("productAdded", 19, 1, 3, "8", None),  # later than cart 1 added 5
        ("cartBuy", None, 1, 4, "0", "7"), ("productAdded", 40, 1, 5, "9", None), ("cartBuy", 41, 1, 5, "0", None),
        ("productAdded", 50, None, 6, "5", None), ("productAdded", 60, 2, None, "5", None), (None, 70, 3, 7, "5", None),
        ("productAdded", 80, 2, 8, "5", None), ("login", 79, 4, 8, "0", ""),  # the largest customer has the cart
    ]
    rows = [(*row, i, at(1)) for i, row in enumerate(log)]
    found = baskets.cart_recovery_list(events(spark, rows + rows[4:7])).collect()
    assert sorted(map(tuple, found)) == [(1, 5, 1, None), (1, 7, 1, 30), (4, 5, 1, 80)]


def test_recovery_list_reads_and_shuffles_its_events_once(spark):
    folder = f"{tempfile.mkdtemp(prefix='run-recovery-')}/events"
    events(spark, [("productAdded", 1, 1, 1, "5", "", 1, at(1)), ("cartBuy", 2, 1, 2, "0", "6", 2, at(1))]).write.parquet(folder)
    found = baskets.cart_recovery_list(spark.read.parquet(folder))
    assert [tuple(r) for r in found.collect()] == [(1, 5, 1, 1)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1
    assert plan.count("ReusedExchange") == 1


def test_gaps_within_and_between_stretches(spark):
    times = {1: [5, 5, 100, 7200, 7201, None], 2: [None], 3: [42, 42], 4: [-10, 10, 30]}
    rows = [("login", t, 1, cart, "0", "", i, at(1)) for cart, ts in times.items() for i, t in enumerate(ts)]
    found = {tuple(r) for r in timing.cart_session_gaps(events(spark, rows)).collect()}
    assert found == {(1, 6, 7100, 100), (2, 1, None, None), (3, 2, 0, 42), (4, 3, 20, -10)}
