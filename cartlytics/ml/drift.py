"""Drift of numeric features between a new arrival day and the feature history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlytics.operators.aggregates import (
    cart_added_count, cart_duration_since_login, cart_removed_count, cart_thinking_time,
)
from cartlytics.operators.filters import typed_events

DRIFT_COLUMNS = ["duration", "added", "removed", "thinking"]


def day_features(events_of_day: DataFrame) -> DataFrame:
    return (typed_events(events_of_day).groupBy("cart")
            .agg(cart_duration_since_login().alias("duration"), cart_added_count().alias("added"),
                 cart_removed_count().alias("removed"), cart_thinking_time().alias("thinking")))


def _profile(rows: DataFrame, prefix: str) -> DataFrame:
    pairs = ", ".join(f"'{c}', CAST({c} AS DOUBLE)" for c in DRIFT_COLUMNS)
    long = rows.selectExpr(f"stack({len(DRIFT_COLUMNS)}, {pairs}) AS (column, value)")
    return long.groupBy("column").agg(
        F.count_if(F.col("value").isNull()).alias(f"{prefix}_n_null"),
        F.avg("value").alias(f"{prefix}_mean"),
        F.stddev_pop("value").alias(f"{prefix}_std"))


def feature_drift_report(history: DataFrame, events_of_day: DataFrame) -> DataFrame:
    """Per numeric feature: null count, mean and population std on each side, and the shift."""
    hist = _profile(history, "hist")
    new = _profile(day_features(events_of_day), "new")
    shift = F.when((F.col("hist_std") != 0) & F.col("hist_std").isNotNull(),
                   (F.col("new_mean") - F.col("hist_mean")) / F.col("hist_std"))
    return (hist.join(new, "column", "full")
            .select("column",
                    F.coalesce("hist_n_null", F.lit(0)).alias("hist_n_null"), "hist_mean", "hist_std",
                    F.coalesce("new_n_null", F.lit(0)).alias("new_n_null"), "new_mean", "new_std",
                    shift.alias("shift")))


def drift_report_sql(day: str) -> str:
    """DuckDB statement of the drift report for arrival day ``day`` ('yyyy/MM/dd'), used in tests."""
    def side(table: str, prefix: str) -> str:
        rows = " UNION ALL ".join(
            f"SELECT '{c}' AS \"column\", CAST({c} AS DOUBLE) AS value FROM {table}" for c in DRIFT_COLUMNS)
        return (f"SELECT \"column\", count(*) FILTER (WHERE value IS NULL) AS {prefix}_n_null, "
                f"avg(value) AS {prefix}_mean, stddev_pop(value) AS {prefix}_std "
                f"FROM ({rows}) GROUP BY \"column\"")
    return f"""
WITH nd AS (
  SELECT cart, max("timestamp") - min("timestamp") FILTER (WHERE type = 'login') AS duration,
         count(*) FILTER (WHERE type = 'productAdded') AS added,
         count(*) FILTER (WHERE type = 'productRemoved') AS removed,
         max("timestamp") - max("timestamp") FILTER (WHERE type = 'productAdded') AS thinking
  FROM cart_events
  WHERE type IS NOT NULL AND strftime(arrival_ts AT TIME ZONE 'UTC', '%Y/%m/%d') = '{day}'
  GROUP BY cart),
h AS ({side('feature_history', 'hist')}),
n AS ({side('nd', 'new')})
SELECT "column", coalesce(hist_n_null, 0) AS hist_n_null, hist_mean, hist_std,
       coalesce(new_n_null, 0) AS new_n_null, new_mean, new_std,
       CASE WHEN hist_std <> 0 THEN (new_mean - hist_mean) / hist_std END AS shift
FROM h FULL OUTER JOIN n USING ("column")
"""
