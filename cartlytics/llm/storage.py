"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlytics.session import new_run_folder


def written(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows, written as Parquet and read back: computed once, compact, and safe from lost executors."""
    folder = new_run_folder(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def file_uri(spark: SparkSession, path: str) -> str:
    """The path with the scheme of its file system, for readers and writers outside Spark."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()
    return found.replace("file:/", "file:///", 1) if found.startswith("file:/") and not found.startswith("file:///") else found
