"""Reports, rules, quality checks and warehouse operators against DuckDB statements."""

from __future__ import annotations

import os

import pytest

from cartlytics.operators import payloads, quality, warehouse
from cartlytics.tables import read_table
from cartlytics.schemas import WAREHOUSE_COLUMNS
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

FOLDERS = [data_dir("sf0.001"), os.path.join(os.environ["TEST_DATA_DIR"], "odd")]

WAREHOUSE_CASES = [
    (warehouse.customer_cart_history, warehouse.CUSTOMER_CART_HISTORY_SQL),
    (warehouse.warehouse_duplicate_rows, warehouse.WAREHOUSE_DUPLICATE_ROWS_SQL),
    (warehouse.repair_warehouse_duplicates, warehouse.DISTINCT_WAREHOUSE_ROWS_SQL),
    (warehouse.warehouse_cart_rollup, warehouse.WAREHOUSE_CART_ROLLUP_SQL),
]


def _folders():
    return [f for f in FOLDERS if os.path.isdir(f)]


@pytest.mark.parametrize("folder", _folders())
def test_warehouse_operators_match_oracle(spark, folder):
    con = duck(folder)
    rows = read_table(spark, folder, "warehouse_carts").select(*WAREHOUSE_COLUMNS)
    for op, sql in WAREHOUSE_CASES:
        assert_same(op(rows), con, sql)


@pytest.mark.parametrize("folder", _folders())
def test_payload_parsing_matches_oracle(spark, folder):
    con = duck(folder)
    assert_same(payloads.parse_stream_payloads(read_table(spark, folder, "stream_records")), con,
                payloads.PARSE_STREAM_PAYLOADS_SQL)


@pytest.mark.parametrize("folder", _folders())
def test_payload_issues_match_oracle(spark, folder):
    con = duck(folder)
    assert_same(payloads.stream_payload_issues(read_table(spark, folder, "stream_records")), con,
                payloads.STREAM_PAYLOAD_ISSUES_SQL)
