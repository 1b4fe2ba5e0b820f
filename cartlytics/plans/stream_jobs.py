"""Streaming jobs over a tables folder, run until the table's rows are processed.

The table is read as a file stream (``availableNow``), the query runs to the
end of the available input, and the job returns its output read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlytics.functions.columns import hour_key
from cartlytics.plans.ml_jobs import model_for
from cartlytics.schemas import ARCHIVED_COLUMNS, RECORD_FIELDS
from cartlytics.session import new_run_folder
from cartlytics.sources.archive import read_event_archive
from cartlytics.streaming import jobs
from cartlytics.streaming.sources import table_stream

UNTIL_DONE = {"availableNow": True}


def run_archive_event_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver the stream tail into a new archive; every record read back with its validity."""
    folder = new_run_folder(spark, "stream-archive")
    records = table_stream(spark, tables_dir, "stream_records")
    queries = jobs.archive_event_stream(records, f"{folder}/archive", f"{folder}/quarantine",
                                        f"{folder}/checkpoints", trigger=UNTIL_DONE)
    for q in queries:
        q.awaitTermination()
    archived = (read_event_archive(spark, f"{folder}/archive")
                .select(*ARCHIVED_COLUMNS,
                        F.concat_ws("/", "year", "month", "day", "hour").alias("hour"),
                        F.lit(True).alias("valid")))
    bad = spark.read.parquet(f"{folder}/quarantine").select(
        *[F.lit(None).cast(t).alias(c) for c, t in zip(
            RECORD_FIELDS, ["string", "bigint", "int", "bigint", "string", "string"])],
        F.col("record_id").alias("seq"), F.col("received_at").alias("arrival_ts"),
        hour_key("received_at").alias("hour"), F.lit(False).alias("valid"))
    return archived.unionByName(bad)


def run_stream_dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_run_folder(spark, "stream-dedupe")
    q = jobs.stream_dedupe_events(table_stream(spark, tables_dir, "cart_events"),
                                  f"{folder}/events", f"{folder}/checkpoint", trigger=UNTIL_DONE)
    q.awaitTermination()
    return spark.read.parquet(f"{folder}/events")


def run_stream_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = new_run_folder(spark, "stream-scores")
    model = model_for(spark, tables_dir)
    q = jobs.stream_score_requests(model, table_stream(spark, tables_dir, "score_requests"),
                                   f"{folder}/scores", f"{folder}/checkpoint", trigger=UNTIL_DONE)
    q.awaitTermination()
    return spark.read.parquet(f"{folder}/scores")


# DuckDB statement of the closed-hour type counts over a whole table, used to test them.
STREAM_EVENT_TYPE_COUNTS_SQL = """
SELECT strftime(arrival_ts AT TIME ZONE 'UTC', '%Y/%m/%d/%H') AS hour, type, count(*) AS n_rows,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS n_null_timestamp
FROM cart_events GROUP BY 1, 2
"""
