"""Export of warehouse cart rows to an external SQL database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlytics.schemas import WAREHOUSE_COLUMNS

# Column types used when the external table has to be created.
CREATE_COLUMN_TYPES = ("customer INTEGER, cart BIGINT, duration INTEGER, buy VARCHAR(10), "
                       "added INTEGER, removed INTEGER, thinking INTEGER, cartstart BIGINT, "
                       "cartstarttime TIMESTAMP")


def export_carts_jdbc(rows: DataFrame, url: str, table: str,
                      properties: dict[str, str] | None = None) -> None:
    """Append rows to ``table`` at ``url``, creating it with the warehouse types if absent.

    Never overwrites: the external table has no key, like the warehouse table.
    """
    (rows.select(*WAREHOUSE_COLUMNS).write
     .option("createTableColumnTypes", CREATE_COLUMN_TYPES)
     .jdbc(url, table, mode="append", properties=properties or {}))


def read_jdbc(spark: SparkSession, url: str, table: str,
              properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})
