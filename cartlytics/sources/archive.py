"""The event archive: gzip JSON lines in one folder per UTC arrival hour.

Folders are ``year=YYYY/month=MM/day=DD/hour=HH``, so a scan of one hour or
one day is a partition filter that lists and reads only those folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlytics.functions.columns import utc_text
from cartlytics.schemas import ARCHIVED_COLUMNS, ARCHIVED_EVENT, EVENT
from cartlytics.session import open_folders, path_exists

PARTITIONS = ["year", "month", "day", "hour"]
# Microsecond timestamps with the zone offset, so arrival times round-trip exactly.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Gzip files cannot be split, so a file is read by one task: capping records
# per file keeps a busy hour readable in parallel.
RECORDS_PER_FILE = 1_000_000
# Hours are dealt to so many partitions at least. Each part of a split partition may
# hold rows of all its hours and so write a file for each; with few hours in a
# partition, mostly busy hours are split. Small partitions are merged again. With up
# to 200 partitions, Spark's shuffle writes rows to files without gathering them in memory.
HOUR_PARTITIONS = 200

ARCHIVE_SCHEMA = T.StructType(ARCHIVED_EVENT.fields + [
    T.StructField(p, T.StringType()) for p in PARTITIONS])


def with_hour_folders(events: DataFrame) -> DataFrame:
    ts = F.col("arrival_ts")
    return events.select(*ARCHIVED_COLUMNS,
                         utc_text(ts, "yyyy").alias("year"), utc_text(ts, "MM").alias("month"),
                         utc_text(ts, "dd").alias("day"), utc_text(ts, "HH").alias("hour"))


def write_event_archive(events: DataFrame, root: str) -> None:
    """Write events as gzip JSON lines by arrival hour, replacing the hours they cover.

    Null fields are written as JSON null. Rows are rebalanced by hour before
    the write: an hour's rows meet in one task, so it gets few files, unless
    they are many; adaptive execution then splits them over several tasks.
    The events are read once, as no sample of arrival times is needed, and
    travel without the names of their folders.
    """
    hour = F.floor(F.unix_seconds("arrival_ts") / 3600)
    parts = max(HOUR_PARTITIONS, int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    by_hour = events.select(*ARCHIVED_COLUMNS, hour.alias("_hour")).hint("rebalance", parts, "_hour")
    write_hour_folders(with_hour_folders(by_hour), root)


def write_hour_folders(filed: DataFrame, root: str) -> None:
    """Write events that carry their folder columns, as they are dealt to tasks."""
    with open_folders(filed.sparkSession):
        (filed.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .option("compression", "gzip")
         .option("ignoreNullFields", "false")
         .option("timestampFormat", TIMESTAMP_FORMAT)
         .option("maxRecordsPerFile", RECORDS_PER_FILE)
         .partitionBy(*PARTITIONS)
         .json(root))


def read_event_archive(spark: SparkSession, root: str) -> DataFrame:
    """The whole archive with the declared schema plus its folder columns."""
    return (spark.read.schema(ARCHIVE_SCHEMA)
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .option("mode", "PERMISSIVE")
            .json(root))


def _parts(key: str, n: int) -> list[str]:
    parts = key.strip("/").split("/")
    if len(parts) != n or not all(p.isdigit() for p in parts):
        raise ValueError(f"expected a slice key of {n} numeric parts, got {key!r}")
    return parts


def scan_hour_slice(spark: SparkSession, root: str, hour: str) -> DataFrame:
    """Events of one arrival hour 'yyyy/MM/dd/HH'; other hour folders are not read."""
    y, m, d, h = _parts(hour, 4)
    return (read_event_archive(spark, root)
            .where((F.col("year") == y) & (F.col("month") == m)
                   & (F.col("day") == d) & (F.col("hour") == h))
            .select(*ARCHIVED_COLUMNS))


def scan_day_slice(spark: SparkSession, root: str, day: str) -> DataFrame:
    """Events of one arrival day 'yyyy/MM/dd', all of its hour folders."""
    y, m, d = _parts(day, 3)
    return (read_event_archive(spark, root)
            .where((F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d))
            .select(*ARCHIVED_COLUMNS))


def scan_delivery_slice(spark: SparkSession, root: str, key: str = "") -> DataFrame:
    """Records of a delivery service's archive, whose folders are bare ``yyyy/MM/dd/HH``.

    ``key`` is an hour, a day or any other leading part of such a folder name;
    only that folder is listed and read. Returns the six record fields and
    ``hour``, the folder of the record's file. A missing folder has no records.
    """
    folder = f"{root.rstrip('/')}/{key.strip('/')}".rstrip("/")
    if not path_exists(spark, folder):
        return spark.createDataFrame([], T.StructType(EVENT.fields + [T.StructField("hour", T.StringType())]))
    hour = F.regexp_extract(F.substring_index(F.input_file_name(), "/", -5), r"^(\d{4}/\d{2}/\d{2}/\d{2})/", 1)
    return (spark.read.schema(EVENT).option("mode", "PERMISSIVE").option("recursiveFileLookup", "true")
            .json(folder).withColumn("hour", hour))


def scan_events_json(spark: SparkSession, path: str) -> DataFrame:
    """Wire records (plain or gzip JSON lines) with the declared six-field schema.

    An unreadable line yields a row of nulls, which the typed-event filter drops.
    """
    return spark.read.schema(EVENT).option("mode", "PERMISSIVE").json(path)
