"""Streaming sources over Parquet tables and archive folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlytics.session import list_dir, path_exists


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of the tables folder read as a stream of its files (schema from the table)."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def _is_dir(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path) and bool(list_dir(spark, path)) and _status_is_dir(spark, path)


def _status_is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).getFileStatus(p).isDirectory()
