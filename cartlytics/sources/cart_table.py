"""The warehouse cart table: typed rows distributed by customer, sorted by start time.

The table is a Parquet data-source table bucketed by ``customer`` and sorted
by ``cartstarttime`` within each bucket, so per-customer reports read it
without a shuffle. Loads by the hourly job add a ``slice`` partition column
and overwrite only the slices they write, which makes a rerun of an hour
replace that hour's rows instead of duplicating them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlytics.schemas import WAREHOUSE_COLUMNS

#: Buckets of a new table. One that holds billions of rows an hour needs more; the count is fixed for good.
DEFAULT_BUCKETS = 4
#: Rows of one bucket that a stream's task writes.
ROWS_PER_TASK = 5_000_000

_DDL_COLUMNS = ("customer INT, cart BIGINT, duration INT, buy STRING, added INT, removed INT, "
                "thinking INT, cartstart BIGINT, cartstarttime TIMESTAMP")


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def create_cart_table(spark: SparkSession, name: str, location: str,
                      buckets: int = DEFAULT_BUCKETS, sliced: bool = False) -> None:
    """Create the (empty) table if it does not exist.

    With ``sliced`` the table is also partitioned by the arrival-hour ``slice``.
    """
    partition = "PARTITIONED BY (slice)" if sliced else ""
    slice_col = ", slice STRING" if sliced else ""
    # Inserts take the overwrite mode from the table's options, not from the
    # writer; declaring it here makes every slice overwrite dynamic whatever
    # the session's setting.
    options = "OPTIONS ('partitionOverwriteMode' 'dynamic')" if sliced else ""
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {_quote(name)} ({_DDL_COLUMNS}{slice_col})
        USING parquet {options} {partition}
        CLUSTERED BY (customer) SORTED BY (cartstarttime) INTO {buckets} BUCKETS
        LOCATION '{location}'""")


def append_rows(rows: DataFrame, name: str) -> None:
    """Append rows with no key check; the table's bucket and sort spec apply."""
    sliced = "slice" in rows.columns
    cols = WAREHOUSE_COLUMNS + (["slice"] if sliced else [])
    rows = _clustered(rows.select(*cols), bucket_count(rows.sparkSession, name), sliced)
    rows.write.insertInto(_quote(name), overwrite=False)


def bucket_count(spark: SparkSession, name: str) -> int:
    """Number of buckets of a table, from its catalog entry."""
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect():
        if row[0] == "Num Buckets":
            return int(row[1])
    raise ValueError(f"{name} is not bucketed")


def _clustered(rows: DataFrame, buckets: int, by_slice: bool) -> DataFrame:
    """Rows grouped by slice and bucket, so that few tasks write to one bucket of a slice.

    Spark assigns bucket ``pmod(hash(customer), n)``. Rebalancing on the same
    expression splits the bucket of a customer with very many rows over several
    tasks, each with a file of its own. Rebalancing needs adaptive execution,
    which streams run without; their rows, which should be persisted, are
    counted and large buckets split by cart.
    """
    rows = rows.withColumn("bucket", F.expr(f"pmod(hash(customer), {buckets})"))
    keys = [*(["slice"] if by_slice else []), "bucket"]
    if rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        return rows.hint("rebalance", *keys).drop("bucket")
    # One row for each slice and bucket of the batch.
    parts = rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_TASK).alias("parts"))
    return (rows.join(F.broadcast(parts), keys).repartition(*keys, F.pmod(F.xxhash64("cart"), "parts"))
            .select(*[c for c in rows.columns if c != "bucket"]))


def overwrite_slices(rows: DataFrame, name: str) -> None:
    """Replace the slices present in ``rows``; other slices are untouched."""
    spark = rows.sparkSession
    rows = _clustered(rows.select(*WAREHOUSE_COLUMNS, "slice"), bucket_count(spark, name), True)
    rows.write.insertInto(_quote(name), overwrite=True)


def replace_slice(rows: DataFrame, name: str, hour: str) -> None:
    """Replace one slice, which is left empty when there are no rows."""
    spark = rows.sparkSession
    rows = _clustered(rows.select(*WAREHOUSE_COLUMNS), bucket_count(spark, name), False)
    columns = ", ".join(WAREHOUSE_COLUMNS)
    spark.sql(f"INSERT OVERWRITE {_quote(name)} PARTITION (slice = '{hour}') SELECT {columns} FROM {{rows}}", rows=rows)


def replace_contents(spark: SparkSession, rows: DataFrame, name: str) -> None:
    """Replace all rows in one step, keeping the table's clustering and sort.

    The new contents are computed before the table is overwritten, so a
    query that reads the table itself (as a de-duplication does) is safe.
    """
    staged = rows.select(*WAREHOUSE_COLUMNS).checkpoint(eager=True)
    _clustered(staged, bucket_count(spark, name), False).write.insertInto(_quote(name), overwrite=True)


def read_cart_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(_quote(name))
