"""When events happen and arrive: pauses within carts, and rows that come after their hour closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlytics.functions.columns import hour_key

# Seconds of event time that are sorted together. A cart of any size has at
# most as many distinct times in one stretch.
STRETCH = 3600
# Seconds after its end at which an arrival hour closes for the hourly stream.
CLOSE_DELAY = 300


def cart_session_gaps(events: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Each cart's longest pause between consecutive event times.

    Distinct times are summed up by stretches of event time: first, last and
    longest gap. Stretches of one cart then only add the gaps between them, so
    a cart that holds a large share of all rows is never sorted in one task.
    """
    time = F.col("timestamp")
    times = (events.where(F.col("type").isNotNull() & F.col("cart").isNotNull())
             .groupBy("cart", F.expr(f"timestamp div {stretch}").alias("stretch"), "timestamp")
             .agg(F.count(F.lit(1)).alias("n")))

    def gap(end, start):
        """Orders by length, then by the earlier start."""
        return F.when(start.isNotNull() & end.isNotNull(), F.struct(F.try_subtract(end, start).alias("length"), (-start).alias("before")))

    before = F.lag("timestamp").over(Window.partitionBy("cart", "stretch").orderBy("timestamp"))
    parts = (times.withColumn("gap", gap(time, before)).groupBy("cart", "stretch")
             .agg(F.sum("n").alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.max("gap").alias("gap")))
    # Rows without a time form a stretch of their own, which comes first and has no last time.
    previous = F.lag("last").over(Window.partitionBy("cart").orderBy("stretch"))
    carts = (parts.withColumn("between", gap(F.col("first"), previous)).groupBy("cart")
             .agg(F.sum("n").alias("n_events"), F.min("first").alias("first"), F.max(F.greatest("gap", "between")).alias("gap")))
    return carts.select(
        "cart", "n_events", F.coalesce(F.col("gap.length"), F.when(F.col("first").isNotNull(), F.lit(0))).cast("bigint").alias("longest_gap"),
        F.coalesce(-F.col("gap.before"), F.col("first")).alias("gap_start"))


def late_rows_recovered_by_backfill(events: DataFrame, reads: DataFrame, delay: int = CLOSE_DELAY) -> DataFrame:
    """Per arrival hour: rows that the backfill loads, and those of them that the hourly stream had dropped.

    ``reads`` says in which batch (``read_at``) the stream read each ``seq``. A
    row is dropped when an earlier batch held a record that arrived more than
    ``delay`` seconds after the end of the row's hour. Rows are first counted
    by hour and batch; the latest arrival before each batch is then a running
    maximum over one row per batch.
    """
    micros = 1_000_000
    ends = (F.floor(F.unix_micros("arrival_ts") / (3600 * micros)).cast("bigint") + 1) * 3600
    cells = (events.select("seq", "type", "arrival_ts").join(reads.select("seq", "read_at"), "seq", "left")
             .groupBy(hour_key().alias("hour"), ends.alias("ends"), "read_at")
             .agg(F.count("type").alias("n_loaded"), F.max(F.unix_micros("arrival_ts")).alias("latest")))
    earlier = Window.orderBy("read_at").rowsBetween(Window.unboundedPreceding, -1)
    batches = (cells.where(F.col("read_at").isNotNull()).groupBy("read_at").agg(F.max("latest").alias("latest"))
               .select("read_at", F.max("latest").over(earlier).alias("seen")))
    # Whole seconds by which the latest arrival seen lies after the end of the hour.
    after = F.ceil((F.col("seen") - F.col("ends") * micros) / micros)
    needed = F.greatest(F.coalesce(after, F.lit(0)), F.lit(0)).cast("bigint")
    return (cells.where("n_loaded > 0").drop("latest").join(batches, "read_at", "left").withColumn("needed", needed)
            .groupBy("hour").agg(F.sum("n_loaded").alias("n_loaded"),
                                 F.sum(F.when(F.col("needed") > delay, F.col("n_loaded")).otherwise(0)).alias("n_recovered"),
                                 F.max("needed").alias("needed_delay")))


# DuckDB statements of both reports, used to test them.
CART_SESSION_GAPS_SQL = """
WITH e AS (SELECT cart, "timestamp" AS t FROM cart_events WHERE type IS NOT NULL AND cart IS NOT NULL),
g AS (SELECT cart, t, lead(t) OVER (PARTITION BY cart ORDER BY t) - t AS gap FROM e WHERE t IS NOT NULL),
b AS (
  SELECT cart, coalesce(gap, 0) AS longest_gap, t AS gap_start FROM g
  QUALIFY row_number() OVER (PARTITION BY cart ORDER BY coalesce(gap, 0) DESC, t) = 1)
SELECT cart, n_events, longest_gap, gap_start
FROM (SELECT cart, count(*) AS n_events FROM e GROUP BY 1) LEFT JOIN b USING (cart)
"""

LATE_ROWS_RECOVERED_SQL = """
WITH e AS (
  SELECT type, arrival_ts, date_trunc('hour', arrival_ts) + INTERVAL 1 HOUR AS ends, read_at
  FROM cart_events LEFT JOIN stream_reads USING (seq)),
b AS (SELECT read_at, max(arrival_ts) AS latest FROM e WHERE read_at IS NOT NULL GROUP BY 1),
s AS (
  SELECT x.read_at, max(y.latest) AS seen FROM b x JOIN b y ON y.read_at < x.read_at GROUP BY 1),
r AS (
  SELECT strftime(arrival_ts AT TIME ZONE 'UTC', '%Y/%m/%d/%H') AS hour,
         greatest(0, coalesce(CAST(ceil((epoch_us(seen) - epoch_us(ends)) / 1e6) AS BIGINT), 0)) AS needed
  FROM e LEFT JOIN s USING (read_at) WHERE type IS NOT NULL)
SELECT hour, count(*) AS n_loaded, count(*) FILTER (WHERE needed > 300) AS n_recovered, max(needed) AS needed_delay
FROM r GROUP BY 1
"""
