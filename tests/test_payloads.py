"""Payload parsing, format issues and wire encoding on made-up payloads."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import os

import pytest

from cartlytics.functions.wire import EVENTS_TO_JSON_SQL, event_json
from cartlytics.operators.payloads import parse_stream_payloads
from cartlytics.tables import cart_events
from tests.conftest import data_dir
from tests.oracle import assert_same, duck
from cartlytics.operators.payloads import parse_stream_payloads, stream_payload_issues
from tests.fixtures import ARRIVAL, events

T = datetime(2024, 6, 10, tzinfo=timezone.utc)

# Made-up stream payloads covering each way a record can depart from the format.
PAYLOADS = [
    (1, '{"type":"login","timestamp":17,"customer":5,"cart":99,"product":0,"productlist":""}'),
    (2, '{"type":5,"timestamp":"17","customer":3000000000,"cart":1.5,"product":"12","x":1}'),
    (3, '{"type":null,"timestamp":1e3,"customer":-2,"cart":12345678901234567890123,"product":1.0}'),
    (4, 'not json'),
    (5, '   '),
    (6, '{"type":"login"'),
    (7, '[1,2]'),
    (8, ' { "type" : "cartBuy" , "timestamp" : 9 , "customer" : 1 , "cart" : 2 , '
        '"product" : 123456789012345678901234 , "productlist" : "1-2" } '),
]


def records(spark):
    return spark.createDataFrame([(i, T, p) for i, p in PAYLOADS],
                                 "record_id bigint, received_at timestamp, payload string")


def test_parse_enforces_declared_kinds(spark):
    got = {r["record_id"]: r for r in parse_stream_payloads(records(spark)).collect()}
    assert tuple(got[1])[2:] == ("login", 17, 5, 99, "0", "", True)
    assert tuple(got[2])[2:] == (None, None, None, None, "12", None, True)
    assert tuple(got[3])[2:] == (None, None, -2, None, None, None, True)
    for i in (4, 5, 6, 7):
        assert tuple(got[i])[2:] == (None,) * 6 + (False,)
    assert tuple(got[8])[2:] == ("cartBuy", 9, 1, 2, "123456789012345678901234", "1-2", True)


def test_issues_name_each_field(spark):
    got = sorted((r["record_id"], r["issue"], r["field"] or "")
                 for r in stream_payload_issues(records(spark)).collect())
    assert (2, "wrong_kind", "type") in got and (2, "extra_key", "x") in got
    assert (2, "missing_key", "productlist") in got and (2, "wrong_kind", "customer") in got
    assert (3, "null_value", "type") in got and (3, "wrong_kind", "product") in got
    assert (4, "not_object", "") in got and (5, "empty", "") in got and (7, "not_object", "") in got
    assert not [g for g in got if g[0] in (1, 8)]


def test_wire_encoding_round_trips(spark):
    rows = [("login", 17, 5, 99, "0", "", 1, ARRIVAL),
            ("productAdded", None, None, 7, "007", 'a"b\\c', 2, ARRIVAL),
            ("cartBuy", 1, 2, 3, "12", "1-2", 3, ARRIVAL)]
    out = {r["seq"]: r["value"] for r in events(spark, rows).select("seq", event_json().alias("value")).collect()}
    assert out[1] == '{"type":"login","timestamp":17,"customer":5,"cart":99,"product":0,"productlist":""}'
    decoded = json.loads(out[2])
    assert list(decoded) == ["type", "timestamp", "customer", "cart", "product", "productlist"]
    assert decoded["product"] == "007" and decoded["productlist"] == 'a"b\\c'
    assert decoded["timestamp"] is None
    assert json.loads(out[3])["product"] == 12


@pytest.mark.parametrize("folder", [data_dir("sf0.001"), os.path.join(os.environ["TEST_DATA_DIR"], "odd")])
def test_wire_encoding_matches_statement(spark, folder):
    if not os.path.isdir(folder):
        pytest.skip("no dirty copy of the tables")
    out = cart_events(spark, folder).select("seq", "arrival_ts", event_json().alias("value"))
    assert_same(out, duck(folder), EVENTS_TO_JSON_SQL)


def test_payload_must_be_one_json_object(spark):
    # Made-up payloads, most of them deliberately broken.
    good = '{"type":"login","timestamp":1,"customer":1,"cart":1,"product":0,"productlist":""}'
    payloads = [good, f" {good} ", f"{good} x", f"{good}{good}", f"{good},{good}", f"{good}]", '{"cart":1,"cart":2}', "[1]"]
    records = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "record_id long, payload string") \
        .selectExpr("record_id", "timestamp_seconds(0) received_at", "payload")
    parsed = parse_stream_payloads(records)
    assert [r["record_id"] for r in parsed.where("valid").orderBy("record_id").collect()] == [0, 1]
