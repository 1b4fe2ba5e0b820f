"""Batch jobs over the tables folder that return one DataFrame each.

Each ``run_*`` function takes a session and the folder that holds the shop's
Parquet tables. Jobs whose purpose includes a write (a quarantine, a
de-duplicated table, a rebuilt warehouse table) perform it into a new folder
under the shared folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlytics.operators import aggregates, baskets, filters, quality, reports, rules, timing, warehouse
from cartlytics.operators.payloads import parse_stream_payloads, stream_payload_issues
from cartlytics.functions.wire import event_json
from cartlytics.schemas import ADDED, WAREHOUSE_COLUMNS
from cartlytics.session import new_run_folder
from cartlytics.sources import cart_table
from cartlytics.tables import cart_events, read_table


def run_cart_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per cart over the whole archive (the hourly question)."""
    return aggregates.cart_summary(cart_events(spark, tables_dir))


def run_cart_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ML feature row per cart over the whole archive."""
    return aggregates.cart_features(cart_events(spark, tables_dir))


def run_cart_event_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.cart_event_lists(cart_events(spark, tables_dir))


def run_typed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.typed_events(cart_events(spark, tables_dir))


def run_events_of_type(spark: SparkSession, tables_dir: str, event_type: str = ADDED) -> DataFrame:
    return filters.events_of_type(cart_events(spark, tables_dir), event_type)


def run_terminal_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.terminal_events(cart_events(spark, tables_dir))


def run_hourly_abandonment_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_abandonment_rate(cart_events(spark, tables_dir))


def run_daily_cart_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_cart_funnel(cart_events(spark, tables_dir))


def run_daily_cart_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_cart_kpis(cart_events(spark, tables_dir))


def run_customer_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_daily_activity(cart_events(spark, tables_dir))


def run_product_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_activity(cart_events(spark, tables_dir))


def run_top_added_products_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_added_products_daily(cart_events(spark, tables_dir))


def run_arrival_lag_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.arrival_lag_by_hour(cart_events(spark, tables_dir))


def run_cart_fragment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cart_fragment_report(cart_events(spark, tables_dir))


def run_hourly_event_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_event_type_counts(cart_events(spark, tables_dir))


def run_approx_duration_quantiles_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_duration_quantiles(cart_events(spark, tables_dir))


def run_approx_distinct_customers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_distinct_estimates(cart_events(spark, tables_dir))


def run_approx_product_add_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_heavy_added_products(cart_events(spark, tables_dir))


def run_product_abandonment_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_abandonment_lift(cart_events(spark, tables_dir))


def run_customer_outcome_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_outcome_trend(cart_events(spark, tables_dir))


def run_replay_cart_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.replay_cart_contents(cart_events(spark, tables_dir))


def run_classify_cart_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.classify_cart_outcome(cart_events(spark, tables_dir))


def run_close_open_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.close_open_carts(cart_events(spark, tables_dir))


def run_audit_cart_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.audit_cart_actions(cart_events(spark, tables_dir))


def run_terminal_contents_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.terminal_contents_audit(cart_events(spark, tables_dir))


def run_outcome_rule_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.outcome_rule_audit(cart_events(spark, tables_dir))


def run_cart_anomaly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.cart_anomaly_report(cart_events(spark, tables_dir))


def run_also_bought_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.also_bought_products(cart_events(spark, tables_dir))


def run_cart_recovery_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.cart_recovery_list(cart_events(spark, tables_dir))


def run_cart_session_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timing.cart_session_gaps(cart_events(spark, tables_dir))


def run_late_rows_recovered_by_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timing.late_rows_recovered_by_backfill(cart_events(spark, tables_dir), read_table(spark, tables_dir, "stream_reads"))


def run_dedupe_cart_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicate the archive and write the result as a new Parquet table."""
    out = new_run_folder(spark, "deduped-events")
    quality.dedupe_cart_events(cart_events(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def run_validate_cart_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every event and quarantine the rows that break a rule.

    The other rows are written beside the quarantine, unchanged.
    """
    out = new_run_folder(spark, "validated-events")
    valid, quarantined = quality.split_valid_rows(cart_events(spark, tables_dir))
    valid.write.parquet(f"{out}/events")
    quarantined.write.parquet(f"{out}/quarantine")
    return (spark.read.parquet(f"{out}/quarantine")
            .select("seq", "arrival_ts", F.explode("rules").alias("rule")))


def run_events_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cart_events(spark, tables_dir).select("seq", "arrival_ts", event_json().alias("value"))


def run_parse_stream_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_stream_payloads(read_table(spark, tables_dir, "stream_records"))


def run_stream_payload_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_payload_issues(read_table(spark, tables_dir, "stream_records"))


def _warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "warehouse_carts").select(*WAREHOUSE_COLUMNS)


def run_customer_cart_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.customer_cart_history(_warehouse(spark, tables_dir))


def run_warehouse_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.warehouse_duplicate_rows(_warehouse(spark, tables_dir))


def run_warehouse_cart_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.warehouse_cart_rollup(_warehouse(spark, tables_dir))


def run_reconcile_warehouse_with_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.reconcile_warehouse_with_features(_warehouse(spark, tables_dir),
                                                       read_table(spark, tables_dir, "feature_history"))


def _table_name(folder: str) -> str:
    return "cart_table_" + folder.rstrip("/").rsplit("-", 1)[-1]


def run_create_cart_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the warehouse rows into a new clustered, sorted cart table and read it back."""
    rows = _warehouse(spark, tables_dir)
    folder = new_run_folder(spark, "cart-table")
    name = _table_name(folder)
    cart_table.create_cart_table(spark, name, folder)
    cart_table.append_rows(rows, name)
    return cart_table.read_cart_table(spark, name).select(*WAREHOUSE_COLUMNS)


def run_repair_warehouse_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the warehouse rows into a cart table, then rewrite it without double loads."""
    rows = _warehouse(spark, tables_dir)
    folder = new_run_folder(spark, "cart-table")
    name = _table_name(folder)
    cart_table.create_cart_table(spark, name, folder)
    cart_table.append_rows(rows, name)
    repaired = warehouse.repair_warehouse_duplicates(cart_table.read_cart_table(spark, name))
    cart_table.replace_contents(spark, repaired, name)
    return cart_table.read_cart_table(spark, name).select(*WAREHOUSE_COLUMNS)
