"""Row filters: the first step of both the hourly and the daily cart job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlytics.functions.columns import is_type
from cartlytics.schemas import TERMINAL_TYPES


def typed_events(events: DataFrame) -> DataFrame:
    """Drop rows whose type is null; any other text, even unknown, is kept."""
    return events.where(F.col("type").isNotNull())


def events_of_type(events: DataFrame, event_type: str) -> DataFrame:
    """Rows whose type equals ``event_type`` exactly (case and spaces count)."""
    return events.where(is_type(event_type))


def terminal_events(events: DataFrame) -> DataFrame:
    """Purchases and discards: the events that close a cart and carry its final list."""
    return events.where(F.col("type").isin(*TERMINAL_TYPES))


# DuckDB statements of the filters, used to test them.
TYPED_EVENTS_SQL = "SELECT * FROM cart_events WHERE type IS NOT NULL"
ADDED_EVENTS_SQL = "SELECT * FROM cart_events WHERE type = 'productAdded'"
TERMINAL_EVENTS_SQL = "SELECT * FROM cart_events WHERE type IN ('cartBuy', 'cartDiscard')"
