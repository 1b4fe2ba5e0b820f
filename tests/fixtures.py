"""Small hand-written event logs used by the tests."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

from cartlytics.schemas import ARCHIVED_EVENT
from cartlytics.sources.archive import scan_events_json

# A hand-written log: cart 1 closes first (terminal event earliest), cart 2
# removes and re-adds a product in the same second, cart 3 is empty, and the
# last cart is a fragment with two customers and the largest 64-bit id.
# The last two lines are a row without type and an unreadable line.
GOLDEN_LINES = [
    '{"type":"login","timestamp":1000,"customer":7,"cart":1,"product":0,"productlist":""}',
    '{"type":"productAdded","timestamp":1010,"customer":7,"cart":1,"product":9500,"productlist":""}',
    '{"type":"productAdded","timestamp":1030,"customer":7,"cart":1,"product":10200,"productlist":""}',
    '{"type":"productRemoved","timestamp":1070,"customer":7,"cart":1,"product":9500,"productlist":""}',
    '{"type":"cartBuy","timestamp":900,"customer":7,"cart":1,"product":0,"productlist":"10200"}',
    '{"type":"login","timestamp":2000,"customer":8,"cart":2,"product":0,"productlist":""}',
    '{"type":"productAdded","timestamp":2010,"customer":8,"cart":2,"product":8000,"productlist":""}',
    '{"type":"productAdded","timestamp":2020,"customer":8,"cart":2,"product":8999,"productlist":""}',
    '{"type":"productRemoved","timestamp":2030,"customer":8,"cart":2,"product":8000,"productlist":""}',
    '{"type":"productAdded","timestamp":2030,"customer":8,"cart":2,"product":8000,"productlist":""}',
    '{"type":"cartDiscard","timestamp":1990,"customer":8,"cart":2,"product":0,"productlist":"8999-8000"}',
    '{"type":"login","timestamp":3000,"customer":9,"cart":3,"product":0,"productlist":""}',
    '{"type":"cartDiscard","timestamp":3005,"customer":9,"cart":3,"product":0,"productlist":""}',
    '{"type":"productAdded","timestamp":4000,"customer":1,"cart":9223372036854775807,"product":9000,"productlist":""}',
    '{"type":"productRemoved","timestamp":4020,"customer":2,"cart":9223372036854775807,"product":7000,"productlist":""}',
    '{"type":null,"timestamp":9999,"customer":7,"cart":1,"product":0,"productlist":""}',
    'not json',
]

BIG = 9223372036854775807
ARRIVAL = datetime(2024, 1, 1, 0, 5, tzinfo=timezone.utc)


def golden_events(spark):
    """The golden log as archived events: seq is the line number, one arrival time."""
    folder = tempfile.mkdtemp(prefix="run-golden-")
    with open(os.path.join(folder, "events.json"), "w") as fh:
        fh.write("\n".join(GOLDEN_LINES) + "\n")
    raw = scan_events_json(spark, folder)
    rows = [tuple(r) + (i + 1, ARRIVAL) for i, r in enumerate(raw.collect())]
    assert len(rows) == 17
    return spark.createDataFrame(rows, ARCHIVED_EVENT)


def events(spark, rows):
    """Archived events from tuples (type, timestamp, customer, cart, product, productlist, seq, arrival)."""
    return spark.createDataFrame(rows, ARCHIVED_EVENT)


def at(hour: int, minute: int = 0, day: int = 1) -> datetime:
    return datetime(2024, 1, day, hour, minute, tzinfo=timezone.utc)
