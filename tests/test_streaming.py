"""Streaming jobs on made-up streams: stream equals batch, restarts add nothing."""

from __future__ import annotations

import glob
import tempfile

from pyspark.sql import functions as F

from cartlytics.operators.reports import hourly_abandonment_rate
from cartlytics.plans.loads import LOADED, backfill_hourly_summaries
from cartlytics.schemas import ARCHIVED_EVENT
from cartlytics.sources import cart_table
from cartlytics.streaming import jobs
from tests.fixtures import at, events
from tests.oracle import spark_bag

UNTIL_DONE = {"availableNow": True}

ROWS = [
    ("login", 1000, 7, 1, "0", "", 1, at(10, 5)),
    ("productAdded", 1010, 7, 1, "9500", "", 2, at(10, 5)),
    ("cartBuy", 900, 7, 1, "0", "9500", 3, at(10, 6)),
    ("cartBuy", 900, 7, 1, "0", "9500", 3, at(10, 6)),
    ("login", 2000, 8, 2, "0", "", 4, at(11, 30)),
    ("productAdded", 2010, 8, 2, "8000", "", 5, at(11, 31)),
    (None, 2020, 8, 2, "0", "", 6, at(11, 32)),
    ("cartDiscard", 1990, 8, 2, "0", "8000", 7, at(12, 1)),
    ("login", 3000, 9, None, "0", "", 8, at(12, 2)),
]
# Later records without a type, whose only role is to move the watermark past hour 12.
CLOSERS = [(None, None, None, -1, "0", "", 100, at(14, 10))]


def _feed(spark, folder: str, rows, part: str) -> None:
    events(spark, rows).write.mode("append").parquet(f"{folder}/{part}")


def _stream(spark, folder):
    return spark.readStream.schema(ARCHIVED_EVENT).option("recursiveFileLookup", "true").parquet(folder)


def test_hourly_summary_stream_equals_batch_and_restart_adds_nothing(spark):
    base = tempfile.mkdtemp(prefix="run-stream-")
    cart_table.create_cart_table(spark, "stream_t", f"{base}/table", sliced=True)
    _feed(spark, f"{base}/in", ROWS, "a")
    _feed(spark, f"{base}/in", CLOSERS, "b")

    def run():
        jobs.stream_hourly_cart_summary(_stream(spark, f"{base}/in"), "stream_t",
                                        f"{base}/ck", trigger=UNTIL_DONE).awaitTermination()
    run()
    _feed(spark, f"{base}/in", CLOSERS, "c")
    run()
    run()
    got = cart_table.read_cart_table(spark, "stream_t").select(*LOADED)
    cart_table.create_cart_table(spark, "batch_t", f"{base}/batch", sliced=True)
    want = backfill_hourly_summaries(spark, events(spark, ROWS), "batch_t")
    assert spark_bag(got) == spark_bag(want, got.columns)
    files = [len(glob.glob(f"{base}/{name}/slice=*/*.parquet")) for name in ("table", "batch")]
    assert 0 < files[0] <= files[1]


def test_kpi_stream_emits_each_closed_hour_once(spark):
    base = tempfile.mkdtemp(prefix="run-stream-")
    _feed(spark, f"{base}/in", ROWS + CLOSERS, "a")

    def run():
        jobs.stream_abandonment_kpis(_stream(spark, f"{base}/in"), f"{base}/out", f"{base}/ck",
                                     trigger=UNTIL_DONE).awaitTermination()
    run()
    _feed(spark, f"{base}/in", CLOSERS, "b")
    run()
    got = spark.read.parquet(f"{base}/out").drop("hour_folder")
    want = hourly_abandonment_rate(events(spark, ROWS))
    assert spark_bag(got) == spark_bag(want, got.columns)


def test_dedupe_stream_keeps_one_row_per_seq(spark):
    base = tempfile.mkdtemp(prefix="run-stream-")
    _feed(spark, f"{base}/in", ROWS, "a")
    jobs.stream_dedupe_events(_stream(spark, f"{base}/in"), f"{base}/out", f"{base}/ck",
                              trigger=UNTIL_DONE).awaitTermination()
    _feed(spark, f"{base}/in", ROWS[2:4], "b")
    jobs.stream_dedupe_events(_stream(spark, f"{base}/in"), f"{base}/out", f"{base}/ck",
                              trigger=UNTIL_DONE).awaitTermination()
    out = spark.read.parquet(f"{base}/out")
    assert out.count() == out.select("seq").distinct().count() == 8


def test_archive_stream_files_valid_records_and_quarantines_the_rest(spark):
    base = tempfile.mkdtemp(prefix="run-stream-")
    # Made-up raw payloads: two good records and one truncated line.
    spark.createDataFrame([
        (1, at(10, 1), '{"type":"login","timestamp":1,"customer":1,"cart":1,"product":0,"productlist":""}'),
        (2, at(11, 1), '{"type":"productAdded","timestamp":2,"customer":1,"cart":1,"product":"5","productlist":""}'),
        (3, at(11, 2), '{"type":"log'),
    ], "record_id bigint, received_at timestamp, payload string").write.parquet(f"{base}/in")
    stream = spark.readStream.schema("record_id bigint, received_at timestamp, payload string") \
        .parquet(f"{base}/in")
    for q in jobs.archive_event_stream(stream, f"{base}/archive", f"{base}/bad", f"{base}/ck",
                                       trigger=UNTIL_DONE):
        q.awaitTermination()
    from cartlytics.sources.archive import read_event_archive
    archived = read_event_archive(spark, f"{base}/archive")
    assert sorted(r["seq"] for r in archived.collect()) == [1, 2]
    assert archived.where(F.col("hour") == "11").count() == 1
    assert [r["record_id"] for r in spark.read.parquet(f"{base}/bad").collect()] == [3]


def test_rows_arriving_after_their_hour_closed_are_dropped(spark):
    base = tempfile.mkdtemp(prefix="run-stream-")
    cart_table.create_cart_table(spark, "late_t", f"{base}/table", sliced=True)
    _feed(spark, f"{base}/in", ROWS + CLOSERS, "a")

    def run():
        jobs.stream_hourly_cart_summary(_stream(spark, f"{base}/in"), "late_t", f"{base}/ck",
                                        trigger=UNTIL_DONE).awaitTermination()
    run()
    _feed(spark, f"{base}/in", CLOSERS, "b")
    run()
    before = spark_bag(cart_table.read_cart_table(spark, "late_t"))
    # A made-up record for the closed hour 10 that shows up after the watermark passed it.
    _feed(spark, f"{base}/in", [("productAdded", 1020, 7, 1, "9600", "", 50, at(10, 59))], "c")
    _feed(spark, f"{base}/in", CLOSERS, "d")
    run()
    assert spark_bag(cart_table.read_cart_table(spark, "late_t")) == before


def test_hourly_summary_streams_from_the_json_archive(spark):
    from cartlytics.sources.archive import ARCHIVE_SCHEMA, TIMESTAMP_FORMAT, write_event_archive
    base = tempfile.mkdtemp(prefix="run-stream-")
    write_event_archive(events(spark, ROWS + CLOSERS), f"{base}/archive")
    cart_table.create_cart_table(spark, "from_archive_t", f"{base}/table", sliced=True)

    def run():
        stream = (spark.readStream.schema(ARCHIVE_SCHEMA).option("timestampFormat", TIMESTAMP_FORMAT)
                  .json(f"{base}/archive"))
        jobs.stream_hourly_cart_summary(stream, "from_archive_t", f"{base}/ck",
                                        trigger=UNTIL_DONE).awaitTermination()
    run()
    # A second closing record rewrites the (never closed) hour folder with a new file.
    write_event_archive(events(spark, [("login", None, None, -1, "0", "", 101, at(14, 11))]),
                        f"{base}/archive")
    run()
    got = cart_table.read_cart_table(spark, "from_archive_t").select(*LOADED)
    cart_table.create_cart_table(spark, "from_archive_batch", f"{base}/batch", sliced=True)
    want = backfill_hourly_summaries(spark, events(spark, ROWS), "from_archive_batch")
    assert spark_bag(got) == spark_bag(want, got.columns)
