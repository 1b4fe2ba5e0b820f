"""Archive, slices, CSV hops and warehouse loads: round trips, reruns and resumption."""

from __future__ import annotations

import glob
import gzip
import os
import tempfile

from pyspark.sql import functions as F

from cartlytics.operators.aggregates import cart_features, cart_summary
from cartlytics.plans import loads
from cartlytics.schemas import ARCHIVED_COLUMNS, ARCHIVED_EVENT
from cartlytics.session import write_text
from cartlytics.sources import cart_table
from cartlytics.sources.archive import read_event_archive, scan_day_slice, scan_delivery_slice, scan_hour_slice, write_event_archive
from tests.fixtures import at, events
from tests.oracle import spark_bag

ROWS = [
    ("login", 1000, 7, 1, "0", "", 1, at(22, 10)),
    ("productAdded", 1010, 7, 1, "9500", "", 2, at(22, 10)),
    ("cartBuy", 900, 7, 1, "0", "9500", 3, at(22, 11)),
    ("login", 2000, 8, 2, "0", "", 4, at(23, 50)),
    ("productAdded", None, 8, 2, "8000", None, 5, at(23, 50)),
    ("productAdded", 2100, 8, 2, "8100", "", 6, at(0, 20, day=2)),
    (None, 2200, 8, None, None, None, 7, at(0, 30, day=2)),
]


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-loads-")


def test_archive_round_trip_and_hour_folders(spark):
    ev = events(spark, ROWS)
    root = f"{folder()}/archive"
    write_event_archive(ev, root)
    assert spark_bag(read_event_archive(spark, root).select(*ARCHIVED_COLUMNS)) == spark_bag(ev)
    files = glob.glob(f"{root}/year=*/month=*/day=*/hour=*/*.json.gz")
    hours = {os.path.dirname(f).split("year=")[1] for f in files}
    assert hours == {"2024/month=01/day=01/hour=22", "2024/month=01/day=01/hour=23",
                     "2024/month=01/day=02/hour=00"}
    assert scan_hour_slice(spark, root, "2024/01/01/23").count() == 2
    assert scan_hour_slice(spark, root, "2030/01/01/00").count() == 0
    assert scan_day_slice(spark, root, "2024/01/01").count() == 5
    # Rewriting one hour replaces that hour only.
    write_event_archive(ev.where(F.col("seq") == 4), root)
    assert scan_hour_slice(spark, root, "2024/01/01/23").count() == 1
    assert read_event_archive(spark, root).count() == 6


def test_archive_write_reads_its_events_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    ev = spark.createDataFrame(spark.sparkContext.parallelize(ROWS, 3).map(counted), ARCHIVED_EVENT)
    root = f"{folder()}/archive"
    write_event_archive(ev, root)
    assert read.value == len(ROWS)
    assert read_event_archive(spark, root).count() == len(ROWS)


def test_a_busy_hour_is_written_by_several_tasks(spark):
    # Made-up events: copies of one record fill an hour, beside an hour with one row.
    busy = spark.range(0, 40_000, 1, 8).select(
        F.lit("login").alias("type"), F.col("id").alias("timestamp"), F.lit(7).alias("customer"), F.lit(1).cast("long").alias("cart"),
        F.lit("0").alias("product"), F.lit(None).cast("string").alias("productlist"), F.lit(1).cast("long").alias("seq"),
        F.when(F.col("id") == 0, F.lit(at(9))).otherwise(F.lit(at(10))).alias("arrival_ts"))
    root, key = f"{folder()}/archive", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "20k")
    try:
        write_event_archive(busy, root)
    finally:
        spark.conf.set(key, before)
    assert len(glob.glob(f"{root}/year=*/month=*/day=*/hour=10/*.json.gz")) > 1
    assert len(glob.glob(f"{root}/year=*/month=*/day=*/hour=09/*.json.gz")) == 1
    assert spark_bag(read_event_archive(spark, root).select(*ARCHIVED_COLUMNS)) == spark_bag(busy)


def test_unordered_hours_get_one_file_each(spark):
    # Made-up events: every input partition holds rows of all 200 hours.
    hour = F.pmod(F.xxhash64("id"), F.lit(200))
    mixed = spark.range(0, 20_000, 1, 8).select(
        F.lit("login").alias("type"), F.col("id").alias("timestamp"), F.lit(7).alias("customer"), F.col("id").alias("cart"),
        F.lit("0").alias("product"), F.lit("").alias("productlist"), F.col("id").alias("seq"),
        F.timestamp_seconds(F.lit(1_704_067_200) + hour * 3600).alias("arrival_ts"))
    root, key = f"{folder()}/archive", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "30k")
    try:
        write_event_archive(mixed, root)
    finally:
        spark.conf.set(key, before)
    assert len(glob.glob(f"{root}/year=*/month=*/day=*/hour=*/*.json.gz")) == 200
    assert read_event_archive(spark, root).count() == 20_000


def test_hour_scan_prunes_other_folders(spark):
    root = f"{folder()}/archive"
    write_event_archive(events(spark, ROWS), root)
    plan = scan_hour_slice(spark, root, "2024/01/01/22")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "hour" in plan


def test_hourly_load_rerun_replaces_and_empty_hour_succeeds(spark):
    base = folder()
    archive = f"{base}/archive"
    write_event_archive(events(spark, ROWS), archive)
    cart_table.create_cart_table(spark, "hourly_t", f"{base}/table", sliced=True)
    first = loads.hourly_cart_summary_load(spark, archive, "hourly_t", f"{base}/staging",
                                           "2024-01-02T00:20:00+00:00")
    assert first.count() == 1
    loads.hourly_cart_summary_load(spark, archive, "hourly_t", f"{base}/staging",
                                   "2024-01-02T00:20:00+00:00")
    assert cart_table.read_cart_table(spark, "hourly_t").count() == 1
    empty = loads.hourly_cart_summary_load(spark, archive, "hourly_t", f"{base}/staging",
                                           "2024-01-05T00:20:00+00:00")
    assert empty.count() == 0
    assert glob.glob(f"{base}/staging/2024/01/01/23/part-*")


def test_catch_up_resumes_after_recorded_hour(spark):
    base = folder()
    archive = f"{base}/archive"
    write_event_archive(events(spark, ROWS), archive)
    cart_table.create_cart_table(spark, "catch_t", f"{base}/table", sliced=True)
    state = f"{base}/state"
    write_text(spark, state, "2024/01/01/22")
    out = loads.catch_up_hourly_loads(spark, archive, "catch_t", f"{base}/staging", state,
                                      "2024/01/01/21", "2024-01-02T01:05:00+00:00")
    assert sorted({r["slice"] for r in out.collect()}) == ["2024/01/01/23", "2024/01/02/00"]
    assert open(state).read().strip() == "2024/01/02/00"


def test_backfill_matches_per_hour_loads(spark):
    base = folder()
    ev = events(spark, ROWS)
    cart_table.create_cart_table(spark, "backfill_t", f"{base}/table", sliced=True)
    all_hours = loads.backfill_hourly_summaries(spark, ev, "backfill_t")
    again = loads.backfill_hourly_summaries(spark, ev, "backfill_t")
    assert spark_bag(all_hours) == spark_bag(again)
    assert sorted(r["slice"] for r in all_hours.collect()) == \
        ["2024/01/01/22", "2024/01/01/23", "2024/01/02/00"]


def test_merge_stream_tail_twice_adds_nothing(spark):
    base = folder()
    archive = events(spark, ROWS[:3])
    # Made-up tail: a re-delivery of seq 3, a new record, a resend under a new id, and junk.
    tail = spark.createDataFrame([
        (3, at(22, 11), '{"type":"cartBuy","timestamp":900,"customer":7,"cart":1,"product":0,"productlist":"9500"}'),
        (10, at(23, 1), '{"type":"login","timestamp":3000,"customer":9,"cart":3,"product":0,"productlist":""}'),
        (10, at(23, 1), '{"type":"login","timestamp":3000,"customer":9,"cart":3,"product":0,"productlist":""}'),
        (11, at(23, 2), '{"type":"login","timestamp":1000,"customer":7,"cart":1,"product":0,"productlist":""}'),
        (12, at(23, 3), '{"type":'),
    ], "record_id bigint, received_at timestamp, payload string")
    merged = loads.merge_stream_tail(spark, archive, tail, f"{base}/delta", f"{base}/quarantine")
    assert sorted(r["seq"] for r in merged.collect()) == [1, 2, 3, 10, 11]
    again = loads.merge_stream_tail(spark, archive, tail, f"{base}/delta", f"{base}/quarantine")
    assert again.count() == 5
    assert spark.read.parquet(f"{base}/quarantine").where("record_id = 12").count() >= 1


def test_bucket_count_does_not_depend_on_rows(spark):
    for rows in (1, 5000):
        name = f"buckets_{rows}"
        cart_table.create_cart_table(spark, name, folder())
        carts = spark.range(rows).selectExpr(
            "cast(id % 9 as int) customer", "id cart", "1 duration", "'true' buy", "1 added", "0 removed",
            "0 thinking", "id cartstart", "timestamp_seconds(id) cartstarttime")
        cart_table.append_rows(carts, name)
        assert cart_table.bucket_count(spark, name) == cart_table.DEFAULT_BUCKETS > 1
        assert spark.table(name).count() == rows


def test_rerun_of_an_hour_without_rows_leaves_none(spark):
    name = "emptied_hour"
    cart_table.create_cart_table(spark, name, folder(), sliced=True)
    row = spark.range(1).selectExpr(
        "1 customer", "id cart", "1 duration", "'true' buy", "1 added", "0 removed", "0 thinking",
        "id cartstart", "timestamp_seconds(id) cartstarttime")
    for hour in ("2024/01/01/22", "2024/01/01/23"):
        cart_table.replace_slice(row, name, hour)
    cart_table.replace_slice(row.where("false"), name, "2024/01/01/22")
    assert [r["slice"] for r in spark.table(name).collect()] == ["2024/01/01/23"]


def test_staging_load_twice_loads_each_slice_once(spark):
    base = folder()
    cart_table.create_cart_table(spark, "staging_t", f"{base}/table", sliced=True)
    # Made-up staging lines of two hour folders, one of them malformed.
    lines = spark.createDataFrame([
        ("staging/2024/01/01/22/part-r-00000", 1, '7,1,110,false,1,0,0,1000,""'),
        ("staging/2024/01/01/22/part-r-00000", 2, '8,2,40,true,3,1,0,2000,""'),
        ("staging/2024/01/01/23/part-r-00000", 1, '9,3,5,true,0,0,,3000,""'),
        ("staging/2024/01/01/23/part-r-00000", 2, '9,3,5,tr'),
    ], "path string, line_no int, line string")
    first = loads.load_staging_summaries(spark, lines, "staging_t", f"{base}/quarantine")
    assert first.count() == 3
    loads.load_staging_summaries(spark, lines, "staging_t", f"{base}/quarantine")
    table = cart_table.read_cart_table(spark, "staging_t")
    assert table.count() == 3
    assert sorted(r["slice"] for r in table.collect()) == ["2024/01/01/22", "2024/01/01/22", "2024/01/01/23"]
    # Another file of a loaded hour is added; the rejected line is quarantined once.
    more = lines.limit(1).selectExpr("'staging/2024/01/01/22/part-r-00001' path", "line_no", "line")
    assert loads.load_staging_summaries(spark, lines.unionByName(more), "staging_t", f"{base}/quarantine").count() == 1
    assert cart_table.read_cart_table(spark, "staging_t").count() == 4
    assert spark.read.parquet(f"{base}/quarantine").count() == 1


def test_import_of_a_delivery_archive(spark):
    base = folder()
    # A made-up archive of two hours, with a null field and a repeated record.
    lines = {"2024/01/01/22": ['{"type":"login","timestamp":1,"customer":7,"cart":1,"product":"0","productlist":""}'] * 2,
             "2024/01/01/23": ['{"type":null,"timestamp":2,"customer":null,"cart":1,"product":"5","productlist":""}']}
    for hour, texts in lines.items():
        os.makedirs(f"{base}/streams/{hour}")
        with gzip.open(f"{base}/streams/{hour}/delivery-1.gz", "wt") as file:
            file.write("\n".join(texts))
    # Reading one hour lists the files of its folder only.
    one = scan_delivery_slice(spark, f"{base}/streams", "2024/01/01/22")
    assert [os.path.dirname(f).split("streams/")[1] for f in one.inputFiles()] == ["2024/01/01/22"]
    assert scan_delivery_slice(spark, f"{base}/streams", "2025/01").count() == 0
    loads.import_delivery_archive(spark, f"{base}/streams", f"{base}/archive")
    first = spark_bag(read_event_archive(spark, f"{base}/archive"))
    loads.import_delivery_archive(spark, f"{base}/streams", f"{base}/archive", "2024/01/01/22")
    assert spark_bag(read_event_archive(spark, f"{base}/archive")) == first
    assert scan_hour_slice(spark, f"{base}/archive", "2024/01/01/22").count() == 2
    assert scan_day_slice(spark, f"{base}/archive", "2024/01/01").where("type is null").first()["product"] == "5"


def test_import_reads_each_delivered_file_once(spark, tmp_path):
    folder = tmp_path / "streams/2024/06/04/05"
    folder.mkdir(parents=True)
    # Two made-up records.
    (folder / "part-0.json").write_text('{"type": "login", "cart": 1}\n{"type": "cartBuy", "cart": 1}\n')
    context = spark.sparkContext
    context.setJobGroup("delivery-import", "")
    try:
        loads.import_delivery_archive(spark, str(tmp_path / "streams"), str(tmp_path / "archive"))
        tracker = context.statusTracker()
        jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup("delivery-import")]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert sum(len(job.stageIds) for job in jobs) == 1
    assert scan_hour_slice(spark, str(tmp_path / "archive"), "2024/06/04/05").count() == 2
