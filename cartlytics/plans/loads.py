"""Warehouse loads and archive jobs.

The hourly job mirrors the shop's hourly pipeline as one Spark application:
scan one arrival-hour folder of the archive, reduce it to one summary row per
cart, write the headerless CSV staging files, read them back by position, type
them as warehouse rows and overwrite that hour's slice of the clustered cart
table. Overwriting by slice makes every load idempotent, so reruns and
catch-ups never duplicate an hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlytics.functions.columns import day_key, hour_key
from cartlytics.functions.slices import hours_after, previous_day_key, previous_hour_key
from cartlytics.operators.aggregates import (
    FEATURE_OUTPUT, cart_features, cart_summary, to_warehouse_rows,
)
from cartlytics.operators.payloads import parse_stream_payloads
from cartlytics.schemas import ARCHIVED_COLUMNS, FEATURES, WAREHOUSE_COLUMNS
from cartlytics.session import new_run_folder, path_exists, read_text, write_text
from cartlytics.sources import cart_table
from cartlytics.sources.archive import (
    PARTITIONS, read_event_archive, scan_day_slice, scan_delivery_slice, scan_hour_slice, write_event_archive,
    write_hour_folders,
)
from cartlytics.sources.csv_files import (
    FEATURE_CSV_READ, FEATURE_CSV_WRITE, parse_staging_lines, read_features_csv, read_summary_csv, write_features_csv,
    write_summary_csv,
)
from cartlytics.plans.common import archive_for
from cartlytics.tables import cart_events, read_table

# Default parameters of the scheduled jobs when run over a tables folder: the
# run of 2024-06-05 00:20 UTC, which loads hour 2024/06/04/23 and day 2024/06/04.
DEFAULT_RUN_TIME = "2024-06-05T00:20:00+00:00"
DEFAULT_HOUR = previous_hour_key(DEFAULT_RUN_TIME)
DEFAULT_DAY = previous_day_key(DEFAULT_RUN_TIME)
DEFAULT_LAST_LOADED = "2024/06/04/20"

LOADED = WAREHOUSE_COLUMNS + ["slice"]


# ---- the hourly load -------------------------------------------------------

def load_hour(spark: SparkSession, archive_root: str, table: str, staging_root: str,
              hour: str) -> None:
    """Summarise one arrival hour and replace that slice of the cart table."""
    events = scan_hour_slice(spark, archive_root, hour)
    folder = f"{staging_root}/{hour}"
    write_summary_csv(cart_summary(events), folder)
    staged = read_summary_csv(spark, folder)
    cart_table.replace_slice(to_warehouse_rows(staged.drop("cartstarttime")), table, hour)


def hourly_cart_summary_load(spark: SparkSession, archive_root: str, table: str,
                             staging_root: str, run_time: str) -> DataFrame:
    """The hourly job for ``run_time``: load the previous arrival hour; return its rows."""
    hour = previous_hour_key(run_time)
    load_hour(spark, archive_root, table, staging_root, hour)
    return cart_table.read_cart_table(spark, table).where(F.col("slice") == hour).select(*LOADED)


def catch_up_hourly_loads(spark: SparkSession, archive_root: str, table: str, staging_root: str,
                          state_file: str, last_loaded: str, run_time: str) -> DataFrame:
    """Load every missed hour after ``last_loaded`` up to the previous hour, in order.

    Each hour is one commit, after which its key is recorded in
    ``state_file``; a restarted catch-up resumes after the recorded hour.
    """
    hours = hours_after(last_loaded, run_time)
    done = read_text(spark, state_file)
    done = done.strip() if done else last_loaded
    for hour in hours:
        if hour <= done:
            continue
        load_hour(spark, archive_root, table, staging_root, hour)
        write_text(spark, state_file, hour)
    return (cart_table.read_cart_table(spark, table)
            .where(F.col("slice").isin(*hours) if hours else F.lit(False)).select(*LOADED))


def backfill_hourly_summaries(spark: SparkSession, events: DataFrame, table: str) -> DataFrame:
    """The hourly summary of every arrival hour in one job, replacing slices already loaded."""
    rows = to_warehouse_rows(cart_summary(events.withColumn("slice", hour_key()), keys=["slice"]))
    cart_table.overwrite_slices(rows.select(*LOADED), table)
    return cart_table.read_cart_table(spark, table).select(*LOADED)


# ---- daily features --------------------------------------------------------

def daily_feature_export(spark: SparkSession, archive_root: str, features_root: str,
                         run_time: str) -> DataFrame:
    """The daily job: features of the previous arrival day as headerless CSV in its folder."""
    day = previous_day_key(run_time)
    folder = f"{features_root}/{day}"
    write_features_csv(cart_features(scan_day_slice(spark, archive_root, day)), folder)
    return read_features_csv(spark, folder).withColumn("day", F.lit(day))


FEATURE_FOLDERS = ["year", "month", "day"]


def backfill_daily_features(spark: SparkSession, events: DataFrame, features_root: str) -> DataFrame:
    """Feature rows of every arrival day, each day written as CSV in its own folder."""
    feats = cart_features(events.withColumn("_day", day_key()), keys=["_day"])
    parts = F.split("_day", "/")
    (feats.select(*FEATURE_OUTPUT, parts[0].alias("year"), parts[1].alias("month"),
                  parts[2].alias("day"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**FEATURE_CSV_WRITE)
     .partitionBy(*FEATURE_FOLDERS).csv(features_root))
    schema = T.StructType(FEATURES.fields + [T.StructField(c, T.StringType()) for c in FEATURE_FOLDERS])
    back = (spark.read.schema(schema).option("pathGlobFilter", "part*").options(**FEATURE_CSV_READ).csv(features_root)
            .fillna("", subset=["productsadded", "productsremoved", "productlist"]))
    return back.select(F.concat_ws("/", "year", "month", "day").alias("day"), *FEATURE_OUTPUT)


# ---- staging files ---------------------------------------------------------

def load_staging_summaries(spark: SparkSession, lines: DataFrame, table: str,
                           quarantine: str) -> DataFrame:
    """Load staged summary lines whose load failed; reject malformed lines.

    Accepted rows are added to the cart table, and rejected lines go to the
    quarantine folder with their path, line number and text. The paths of
    loaded files are kept beside the quarantine, so loading a file again adds
    nothing to either. Returns the rows added.
    """
    loaded = f"{quarantine}-loaded-files"
    if path_exists(spark, loaded):
        lines = lines.join(spark.read.parquet(loaded).distinct(), "path", "left_anti")
    parsed = parse_staging_lines(lines).checkpoint(eager=True)
    parsed.where(~F.col("accepted")).select("path", "line_no", "line") \
        .write.mode("append").parquet(quarantine)
    accepted = parsed.where(F.col("accepted"))
    cart_table.append_rows(accepted.select(*LOADED), table)
    parsed.select("path").distinct().write.mode("append").parquet(loaded)
    return accepted.select("path", "line_no", "slice", *WAREHOUSE_COLUMNS)


# ---- stream tail -----------------------------------------------------------

def merge_stream_tail(spark: SparkSession, archive: DataFrame, records: DataFrame,
                      delta_root: str, quarantine: str) -> DataFrame:
    """Add the tail's records whose sequence number the archive lacks.

    The archive is ``archive`` plus the rows earlier merges appended under
    ``delta_root``. Only the tail's record ids meet the archive (a semi-join
    the planner broadcasts when the tail is small), so the archive itself is
    never shuffled. Returns the merged archive.
    """
    merged_before = _with_delta(spark, archive, delta_root)
    parsed = parse_stream_payloads(records)
    unread = parsed.where(~F.col("valid")).select("record_id", "received_at").dropDuplicates(["record_id"])
    if path_exists(spark, quarantine):
        unread = unread.join(spark.read.parquet(quarantine).select("record_id").checkpoint(), "record_id", "left_anti")
    unread.join(records.select("record_id", "payload").dropDuplicates(["record_id"]), "record_id") \
        .write.mode("append").parquet(quarantine)
    tail = (parsed.where(F.col("valid")).dropDuplicates(["record_id"])
            .select(*[c for c in ARCHIVED_COLUMNS if c not in ("seq", "arrival_ts")],
                    F.col("record_id").alias("seq"), F.col("received_at").alias("arrival_ts")))
    known = merged_before.select("seq").join(tail.select("seq"), "seq", "left_semi")
    new_rows = tail.join(known, "seq", "left_anti").select(*ARCHIVED_COLUMNS)
    new_rows.write.mode("append").parquet(delta_root)
    return _with_delta(spark, archive, delta_root)


def _with_delta(spark: SparkSession, archive: DataFrame, delta_root: str) -> DataFrame:
    base = archive.select(*ARCHIVED_COLUMNS)
    if path_exists(spark, delta_root):
        return base.unionByName(spark.read.parquet(delta_root).select(*ARCHIVED_COLUMNS))
    return base


# ---- archives in other layouts ---------------------------------------------

def import_delivery_archive(spark: SparkSession, delivery_root: str, archive_root: str, key: str = "") -> None:
    """File the records of a delivery service's archive in the event archive, by arrival hour.

    ``key`` limits the import to one hour or day. Hours that are imported again
    are replaced. Their folder is all that is known of the records' arrival, so
    they take the start of the hour as arrival time, and no sequence number.
    A delivered file holds records of one hour only, so the task that reads it
    writes them, without a shuffle.
    """
    records = scan_delivery_slice(spark, delivery_root, key)
    folders = {name: F.substring("hour", start, size) for name, start, size in
               zip(PARTITIONS, (1, 6, 9, 12), (4, 2, 2, 2))}
    arrival = F.concat(F.translate(F.substring("hour", 1, 10), "/", "-"), F.lit(" "), F.substring("hour", 12, 2), F.lit(":00:00Z"))
    filed = records.withColumns({"seq": F.lit(None).cast("bigint"), "arrival_ts": arrival.cast("timestamp"), **folders})
    write_hour_folders(filed.select(*ARCHIVED_COLUMNS, *PARTITIONS), archive_root)


# ---- jobs over a tables folder ---------------------------------------------

def _new_table(spark: SparkSession, purpose: str) -> tuple[str, str]:
    folder = new_run_folder(spark, purpose)
    name = "carts_" + folder.rstrip("/").rsplit("-", 1)[-1]
    cart_table.create_cart_table(spark, name, f"{folder}/table", sliced=True)
    return folder, name


def run_scan_hour_slice(spark: SparkSession, tables_dir: str, hour: str = DEFAULT_HOUR) -> DataFrame:
    return scan_hour_slice(spark, archive_for(spark, tables_dir, hour), hour)


def run_scan_day_slice(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return scan_day_slice(spark, archive_for(spark, tables_dir, day), day)


def run_write_event_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the events as an hour-partitioned gzip JSON archive and read it back."""
    root = new_run_folder(spark, "event-archive")
    write_event_archive(cart_events(spark, tables_dir), root)
    back = read_event_archive(spark, root)
    return back.select(*ARCHIVED_COLUMNS,
                       F.concat_ws("/", "year", "month", "day", "hour").alias("hour"))


def run_write_summary_csv(spark: SparkSession, tables_dir: str, hour: str = DEFAULT_HOUR) -> DataFrame:
    folder = f"{new_run_folder(spark, 'staging')}/{hour}"
    write_summary_csv(cart_summary(scan_hour_slice(spark, archive_for(spark, tables_dir, hour), hour)), folder)
    return spark.read.text(folder).select(F.lit(hour).alias("slice"), F.col("value").alias("line"))


def run_write_features_csv(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    folder = f"{new_run_folder(spark, 'ml')}/{day}"
    write_features_csv(cart_features(scan_day_slice(spark, archive_for(spark, tables_dir, day), day)), folder)
    return spark.read.text(folder).select(F.lit(day).alias("day"), F.col("value").alias("line"))


def run_hourly_cart_summary_load(spark: SparkSession, tables_dir: str,
                                 run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    archive = archive_for(spark, tables_dir, previous_hour_key(run_time))
    folder, name = _new_table(spark, "hourly-load")
    return hourly_cart_summary_load(spark, archive, name, f"{folder}/staging", run_time)


def run_catch_up_hourly_loads(spark: SparkSession, tables_dir: str,
                              last_loaded: str = DEFAULT_LAST_LOADED,
                              run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    archive = archive_for(spark, tables_dir, *hours_after(last_loaded, run_time))
    folder, name = _new_table(spark, "catch-up")
    return catch_up_hourly_loads(spark, archive, name, f"{folder}/staging",
                                 f"{folder}/last_loaded_hour", last_loaded, run_time)


def run_backfill_hourly_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = cart_events(spark, tables_dir)
    _, name = _new_table(spark, "backfill")
    return backfill_hourly_summaries(spark, events, name)


def run_daily_feature_export(spark: SparkSession, tables_dir: str,
                             run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    root = f"{new_run_folder(spark, 'daily-export')}/ml"
    return daily_feature_export(spark, archive_for(spark, tables_dir, previous_day_key(run_time)), root, run_time)


def run_backfill_daily_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = f"{new_run_folder(spark, 'feature-backfill')}/ml"
    return backfill_daily_features(spark, cart_events(spark, tables_dir), root)


def run_load_staging_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "staging_files").select("path", "line_no", "line")
    folder, name = _new_table(spark, "staging-load")
    return load_staging_summaries(spark, lines, name, f"{folder}/quarantine")


def run_merge_stream_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_run_folder(spark, "stream-merge")
    return merge_stream_tail(spark, cart_events(spark, tables_dir),
                             read_table(spark, tables_dir, "stream_records"),
                             f"{folder}/archive-delta", f"{folder}/quarantine")


# DuckDB statements of the load jobs with their default parameters, used to test them.
_HOUR = "strftime(arrival_ts AT TIME ZONE 'UTC', '%Y/%m/%d/%H')"
_DAY = "strftime(arrival_ts AT TIME ZONE 'UTC', '%Y/%m/%d')"

SCAN_HOUR_SLICE_SQL = f"SELECT * FROM cart_events WHERE {_HOUR} = '{DEFAULT_HOUR}'"
SCAN_DAY_SLICE_SQL = f"SELECT * FROM cart_events WHERE {_DAY} = '{DEFAULT_DAY}'"
WRITE_EVENT_ARCHIVE_SQL = f"SELECT *, {_HOUR} AS hour FROM cart_events"

IMPORTED_RECORDS_SQL = f'SELECT type, "timestamp", customer, cart, product, productlist, {_HOUR} AS hour FROM cart_events'


def _warehouse_rows_sql(where: str) -> str:
    return f"""
WITH s AS (
  SELECT {_HOUR} AS slice, cart, max(customer) AS customer,
         max("timestamp") - min("timestamp") AS duration,
         count(*) FILTER (WHERE type = 'cartBuy') = 0 AS not_bought,
         count(*) FILTER (WHERE type = 'productAdded') AS added,
         count(*) FILTER (WHERE type = 'productRemoved') AS removed,
         max("timestamp") - max("timestamp") FILTER (WHERE type = 'productAdded') AS thinking,
         min("timestamp") FILTER (WHERE type = 'login') AS cartstart
  FROM cart_events WHERE type IS NOT NULL GROUP BY 1, 2)
SELECT customer, cart, TRY_CAST(duration AS INTEGER) AS duration,
       CASE WHEN not_bought THEN 'true' ELSE 'false' END AS buy,
       TRY_CAST(added AS INTEGER) AS added, TRY_CAST(removed AS INTEGER) AS removed,
       TRY_CAST(thinking AS INTEGER) AS thinking, cartstart,
       CASE WHEN cartstart BETWEEN -62135596800 AND 253402300799 THEN to_timestamp(cartstart) END
         AS cartstarttime,
       slice
FROM s {where}
"""


HOURLY_CART_SUMMARY_LOAD_SQL = _warehouse_rows_sql(f"WHERE slice = '{DEFAULT_HOUR}'")
BACKFILL_HOURLY_SUMMARIES_SQL = _warehouse_rows_sql("")
CATCH_UP_HOURLY_LOADS_SQL = _warehouse_rows_sql(
    "WHERE slice IN (" + ", ".join(f"'{h}'" for h in hours_after(DEFAULT_LAST_LOADED, DEFAULT_RUN_TIME)) + ")")


def _features_by_day_sql(where: str) -> str:
    return f"""
WITH f AS (
  SELECT {_DAY} AS day, max(customer) AS customer, cart,
         max("timestamp") - min("timestamp") FILTER (WHERE type = 'login') AS duration,
         count(*) FILTER (WHERE type = 'cartBuy') = 0 AS buy,
         count(*) FILTER (WHERE type = 'productAdded') AS added,
         count(*) FILTER (WHERE type = 'productRemoved') AS removed,
         max("timestamp") - max("timestamp") FILTER (WHERE type = 'productAdded') AS thinking,
         coalesce(string_agg(product, '-' ORDER BY "timestamp" NULLS LAST, seq, product)
                  FILTER (WHERE type = 'productAdded' AND product IS NOT NULL), '') AS productsadded,
         coalesce(string_agg(product, '-' ORDER BY "timestamp" NULLS LAST, seq, product)
                  FILTER (WHERE type = 'productRemoved' AND product IS NOT NULL), '') AS productsremoved,
         coalesce(string_agg(productlist, '-' ORDER BY "timestamp" NULLS LAST, seq, productlist)
                  FILTER (WHERE type IN ('cartBuy', 'cartDiscard') AND productlist IS NOT NULL), '')
           AS productlist,
         min("timestamp") FILTER (WHERE type = 'login') AS "timestamp"
  FROM cart_events WHERE type IS NOT NULL GROUP BY 1, 3)
SELECT * FROM f {where}
"""


DAILY_FEATURE_EXPORT_SQL = _features_by_day_sql(f"WHERE day = '{DEFAULT_DAY}'")
BACKFILL_DAILY_FEATURES_SQL = _features_by_day_sql("")

_INT = "'[+-]?[0-9]+'"


def _field_ok(i: int, t: str) -> str:
    return (f"(f[{i}] = '' OR (regexp_full_match(f[{i}], {_INT}) "
            f"AND TRY_CAST(f[{i}] AS {t}) IS NOT NULL))")


def _field(i: int, t: str) -> str:
    return f"TRY_CAST(NULLIF(f[{i}], '') AS {t})"


LOAD_STAGING_SUMMARIES_SQL = f"""
WITH p AS (SELECT path, line_no, string_split(line, ',') AS f FROM staging_files),
v AS (
  SELECT path, line_no, f,
         len(f) = 9 AND f[9] = '""' AND {_field_ok(1, 'INTEGER')} AND {_field_ok(2, 'BIGINT')}
         AND {_field_ok(3, 'INTEGER')} AND f[4] IN ('true', 'false', '')
         AND {_field_ok(5, 'INTEGER')} AND {_field_ok(6, 'INTEGER')} AND {_field_ok(7, 'INTEGER')}
         AND {_field_ok(8, 'BIGINT')} AS ok
  FROM p)
SELECT path, line_no, regexp_extract(path, '(\\d{{4}}/\\d{{2}}/\\d{{2}}/\\d{{2}})/[^/]*$', 1) AS slice,
       {_field(1, 'INTEGER')} AS customer, {_field(2, 'BIGINT')} AS cart,
       {_field(3, 'INTEGER')} AS duration, NULLIF(f[4], '') AS buy,
       {_field(5, 'INTEGER')} AS added, {_field(6, 'INTEGER')} AS removed,
       {_field(7, 'INTEGER')} AS thinking, {_field(8, 'BIGINT')} AS cartstart,
       to_timestamp({_field(8, 'BIGINT')}) AS cartstarttime
FROM v WHERE ok
"""

MERGE_STREAM_TAIL_SQL = """
WITH r AS (
  SELECT record_id, received_at, j, coalesce(json_type(j) = 'OBJECT', false) AS valid
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM stream_records)),
t AS (
  SELECT DISTINCT record_id, received_at,
         CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN json_extract_string(j, '$.type') END AS type,
         CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(j, '$.timestamp') AS BIGINT) END AS "timestamp",
         CASE WHEN json_type(j, '$.customer') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(j, '$.customer') AS INTEGER) END AS customer,
         CASE WHEN json_type(j, '$.cart') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(j, '$.cart') AS BIGINT) END AS cart,
         CASE WHEN json_type(j, '$.product') = 'VARCHAR' THEN json_extract_string(j, '$.product')
              WHEN json_type(j, '$.product') IN ('BIGINT', 'UBIGINT', 'HUGEINT')
              THEN CAST(json_extract(j, '$.product') AS VARCHAR) END AS product,
         CASE WHEN json_type(j, '$.productlist') = 'VARCHAR'
              THEN json_extract_string(j, '$.productlist') END AS productlist
  FROM r WHERE valid AND record_id NOT IN (SELECT seq FROM cart_events WHERE seq IS NOT NULL))
SELECT type, "timestamp", customer, cart, product, productlist, seq, arrival_ts FROM cart_events
UNION ALL
SELECT type, "timestamp", customer, cart, product, productlist, record_id, received_at FROM t
"""
