"""Approximate reports checked against exact answers within their stated error bounds."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from cartlytics.operators import reports
from cartlytics.tables import cart_events
from tests.conftest import data_dir
from tests.oracle import duck

FOLDERS = [f for f in [data_dir("sf0.01"), os.path.join(os.environ["TEST_DATA_DIR"], "odd")]
           if os.path.isdir(f)]

PER_CART = """
SELECT strftime(arrival_ts AT TIME ZONE 'UTC', '%Y/%m/%d/%H') AS hour, cart,
       max("timestamp") - min("timestamp") AS duration,
       max("timestamp") - max("timestamp") FILTER (WHERE type = 'productAdded') AS thinking
FROM cart_events WHERE type IS NOT NULL GROUP BY 1, 2
"""


def _rank_ok(values: list[int], v, q: float) -> bool:
    n = len(values)
    if n == 0:
        return v is None
    s = sorted(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(s) if x == v]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_are_actual_values_within_rank_error(spark, folder):
    exact = duck(folder).sql(PER_CART).df()
    got = reports.hourly_duration_quantiles(cart_events(spark, folder)).collect()
    assert len(got) == exact["hour"].nunique()
    for row in got:
        part = exact[exact["hour"] == row["hour"]]
        assert row["n_carts"] == len(part)
        for col in ("duration", "thinking"):
            values = [int(x) for x in part[col].dropna()]
            assert _rank_ok(values, row[f"{col}_p50"], 0.5)
            assert _rank_ok(values, row[f"{col}_p90"], 0.9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_estimates_within_five_percent(spark, folder):
    exact = duck(folder).sql("""
        SELECT strftime(arrival_ts AT TIME ZONE 'UTC', '%Y/%m/%d') AS day, count(*) AS n_rows,
               count(DISTINCT customer) AS customers, count(DISTINCT cart) AS carts
        FROM cart_events WHERE type IS NOT NULL GROUP BY 1""").df().set_index("day")
    for row in reports.daily_distinct_estimates(cart_events(spark, folder)).collect():
        e = exact.loc[row["day"]]
        assert row["n_rows"] == e["n_rows"]
        assert abs(row["customers"] - e["customers"]) <= 0.05 * e["customers"]
        assert abs(row["carts"] - e["carts"]) <= 0.05 * e["carts"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_products_meet_the_bounds(spark, folder):
    exact = duck(folder).sql("""
        SELECT strftime(arrival_ts AT TIME ZONE 'UTC', '%Y/%m/%d') AS day,
               CAST(product AS BIGINT) AS product, count(*) AS n
        FROM cart_events WHERE type = 'productAdded' AND regexp_full_match(product, '[0-9]+')
        GROUP BY 1, 2""").df()
    totals = exact.groupby("day")["n"].sum()
    got = pd.DataFrame([r.asDict() for r in
                        reports.daily_heavy_added_products(cart_events(spark, folder)).collect()])
    for day, n_day in totals.items():
        mine = got[got["day"] == day].set_index("product")
        truth = exact[exact["day"] == day].set_index("product")["n"]
        assert (mine["n_day"] == n_day).all()
        for product, n in truth.items():
            if n >= 0.01 * n_day:
                assert product in mine.index
            if n < 0.005 * n_day:
                assert product not in mine.index
        for product, row in mine.iterrows():
            assert abs(row["est_added"] - truth[product]) <= 0.001 * n_day
