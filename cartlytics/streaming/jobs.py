"""Streaming operators. Each starts a query and returns its ``StreamingQuery``.

Windowed jobs use the arrival time as event time with a watermark of 300 s,
the delivery buffer's flush interval: an arrival hour closes once a record
arrives more than 300 s after the hour's end, and later records for a closed
hour are dropped (the batch backfill recovers them). Sinks are exactly-once:
file sinks keep a commit log, and ``foreachBatch`` writers overwrite the
slices a batch produced, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlytics.functions.columns import HOUR_FORMAT, is_type, utc_text
from cartlytics.functions.wire import payload_object
from cartlytics.ml.scoring import score_requests
from cartlytics.operators.aggregates import summary_measures, to_warehouse_rows
from cartlytics.operators.payloads import parse_stream_payloads
from cartlytics.schemas import ARCHIVED_COLUMNS, BUY, DISCARD
from cartlytics.sources import cart_table
from cartlytics.sources.archive import PARTITIONS, RECORDS_PER_FILE, TIMESTAMP_FORMAT

CLOSE_DELAY = "300 seconds"
DELIVERY_INTERVAL = "90 seconds"
# Default trigger of the windowed and scoring jobs; pass {"availableNow": True}
# to process what is there and stop, as a replay or a backfill does.
DEFAULT_TRIGGER = {"processingTime": "1 minute"}


def _start(writer, trigger: dict | None):
    return writer.trigger(**(trigger or DEFAULT_TRIGGER))


def _watermarked(events: DataFrame, delay: str) -> DataFrame:
    return events.withWatermark("arrival_ts", delay)


def _has_type() -> F.Column:
    """Whether a record has a type, put so that records without one still move the watermark.

    Tests of ``type`` alone are applied before the watermark is taken; those
    that also need the arrival time are not.
    """
    return F.unix_micros("arrival_ts") < F.when(F.col("type").isNull(), F.lit(-2 ** 63)).otherwise(F.lit(2 ** 63 - 1))


def _slice_of(window_col: str = "window") -> F.Column:
    return utc_text(F.col(f"{window_col}.start"), HOUR_FORMAT)


# ---- archive delivery ------------------------------------------------------

def archive_event_stream(records: DataFrame, archive_root: str, quarantine_root: str,
                         checkpoint_root: str, trigger: dict | None = None
                         ) -> tuple[StreamingQuery, StreamingQuery]:
    """Deliver raw stream records into the gzip JSON archive, one folder per arrival hour.

    Valid payloads are parsed with the fixed event schema and filed by
    arrival hour; payloads that are not one JSON object go unchanged to the
    quarantine. Both outputs are file sinks with their own checkpoints, so a
    restart neither loses nor repeats a record. In production the trigger
    is every 90 s, which leaves time for the write within 300 s of receipt.
    """
    trigger = trigger or {"processingTime": DELIVERY_INTERVAL}
    parsed = parse_stream_payloads(records)
    ts = F.col("received_at")
    events = (parsed.where(F.col("valid"))
              .select("type", "timestamp", "customer", "cart", "product", "productlist",
                      F.col("record_id").alias("seq"), F.col("received_at").alias("arrival_ts"),
                      utc_text(ts, "yyyy").alias("year"), utc_text(ts, "MM").alias("month"),
                      utc_text(ts, "dd").alias("day"), utc_text(ts, "HH").alias("hour")))
    archive = _start(events.writeStream.format("json")
                     .option("compression", "gzip").option("ignoreNullFields", "false")
                     .option("timestampFormat", TIMESTAMP_FORMAT)
                     .option("maxRecordsPerFile", RECORDS_PER_FILE)
                     .option("checkpointLocation", f"{checkpoint_root}/archive")
                     .partitionBy(*PARTITIONS), trigger).start(archive_root)
    bad = records.where(payload_object("payload").isNull()).select("record_id", "received_at", "payload")
    quarantine = _start(bad.writeStream.format("parquet")
                        .option("checkpointLocation", f"{checkpoint_root}/quarantine"),
                        trigger).start(quarantine_root)
    return archive, quarantine


# ---- hourly cart summary ---------------------------------------------------

def stream_hourly_cart_summary(events: DataFrame, table: str, checkpoint: str,
                               delay: str = CLOSE_DELAY, trigger: dict | None = None) -> StreamingQuery:
    """Summarise each arrival hour per cart as it closes and load it into the cart table.

    Each closed hour is emitted once (append mode) and written with a
    slice overwrite, so a batch replayed after a failure adds nothing.
    """
    summary = (_watermarked(events, delay)
               .where(_has_type())
               .groupBy(F.window("arrival_ts", "1 hour"), "cart")
               .agg(*summary_measures()))

    def load(batch: DataFrame, batch_id: int) -> None:
        rows = to_warehouse_rows(batch.withColumn("slice", _slice_of()).drop("window")).persist()
        cart_table.overwrite_slices(rows, table)
        rows.unpersist()

    return _start(summary.writeStream.outputMode("append").foreachBatch(load)
                  .option("checkpointLocation", checkpoint), trigger).start()


# ---- hourly abandonment KPIs -----------------------------------------------

def stream_abandonment_kpis(events: DataFrame, sink: str, checkpoint: str,
                            delay: str = CLOSE_DELAY, trigger: dict | None = None) -> StreamingQuery:
    """Per arrival hour: carts bought, discarded and open, emitted once when the hour closes.

    The per-(hour, cart) outcome is streaming state; a closed hour's carts
    are emitted together and reduced to the hour's row in the batch writer,
    which overwrites that hour's folder of the Parquet sink.
    """
    per_cart = (_watermarked(events, delay)
                .where(_has_type())
                .groupBy(F.window("arrival_ts", "1 hour"), "cart")
                .agg(F.max(is_type(BUY).cast("int")).alias("bought"),
                     F.max(is_type(DISCARD).cast("int")).alias("discarded")))

    def emit(batch: DataFrame, batch_id: int) -> None:
        hours = batch.where(F.col("cart").isNotNull()).groupBy(_slice_of().alias("hour")).agg(
            F.count(F.lit(1)).alias("n_carts"),
            F.count_if(F.col("bought") == 1).alias("n_bought"),
            F.count_if((F.col("bought") == 0) & (F.col("discarded") == 1)).alias("n_discarded"),
            F.count_if((F.col("bought") == 0) & (F.col("discarded") == 0)).alias("n_open"))
        (hours.withColumn("not_bought_share", F.lit(1.0) - F.col("n_bought") / F.col("n_carts"))
         .withColumn("hour_folder", F.col("hour"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("hour_folder").parquet(sink))

    return _start(per_cart.writeStream.outputMode("append").foreachBatch(emit)
                  .option("checkpointLocation", checkpoint), trigger).start()


# ---- event type counts -----------------------------------------------------

def stream_event_type_counts(events: DataFrame, sink: str, checkpoint: str,
                             delay: str = CLOSE_DELAY, trigger: dict | None = None) -> StreamingQuery:
    """Per arrival hour and exact type text: rows and rows without an event time."""
    counts = (_watermarked(events, delay)
              .groupBy(F.window("arrival_ts", "1 hour"), "type")
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.count_if(F.col("timestamp").isNull()).alias("n_null_timestamp"))
              .select(_slice_of().alias("hour"), "type", "n_rows", "n_null_timestamp"))
    return _start(counts.writeStream.outputMode("append").format("parquet")
                  .option("checkpointLocation", checkpoint), trigger).start(sink)


# ---- de-duplication --------------------------------------------------------

def stream_dedupe_events(events: DataFrame, sink: str, checkpoint: str,
                         memory: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    """Pass each delivery sequence number once; re-deliveries within ``memory`` are dropped.

    Seen sequence numbers are kept as state for ``memory`` of arrival time;
    the Parquet file sink commits each batch once.
    """
    unique = (events.withWatermark("arrival_ts", memory)
              .dropDuplicatesWithinWatermark(["seq"])
              .select(*ARCHIVED_COLUMNS))
    return _start(unique.writeStream.format("parquet")
                  .option("checkpointLocation", checkpoint), trigger).start(sink)


# ---- scoring ---------------------------------------------------------------

def stream_score_requests(model: PipelineModel, requests: DataFrame, sink: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Score requests as they arrive with a model loaded once, into a Parquet sink."""
    scored = score_requests(model, requests)
    return _start(scored.writeStream.format("parquet")
                  .option("checkpointLocation", checkpoint), trigger).start(sink)
