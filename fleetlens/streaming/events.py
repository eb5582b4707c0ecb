"""Hourly event summary over the live event feed, and event ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.common import micros_between
from fleetlens.operators.events import first_deliveries, parse_events
from fleetlens.session import new_run_dir
from fleetlens.sinks import append_partitions, path_exists, staged
from fleetlens.sources.streams import MAX_BATCH_BYTES, stream_table
from fleetlens.streaming.common import append_parquet, event_time, run_available


KEPT_EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("server_id", T.LongType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("event_name", T.StringType()), T.StructField("duration_us", T.LongType()),
])


def kept_events(batch: DataFrame, max_future_s: int = 300) -> DataFrame:
    """What counts of one batch of raw events: the earliest received good row of every ``event_id``.

    Rows whose server clock runs more than ``max_future_s`` ahead of the
    collector are dropped first, so one fast clock cannot make the rest of the
    fleet late.
    """
    parsed = parse_events(batch, {"duration_us": "bigint"}, dedupe=False).filter(
        ~F.col("is_malformed") & (micros_between("received_at", "ts") <= F.lit(max_future_s * 1_000_000)))
    return first_deliveries(parsed.select("received_at", *KEPT_EVENT_SCHEMA.names)).select(*KEPT_EVENT_SCHEMA.names)


def stream_event_summary(kept: DataFrame, bucket: str = "1 hour", delay: str = "1 hour") -> DataFrame:
    """Event counts and durations per bucket, server and event name, as a stream.

    ``kept`` has an ``event_id`` once per batch.  An id that came in an earlier
    batch does not count again, however long ago that was, so the state holds
    every id.  Buckets are emitted once, when the watermark passes their end.
    """
    timed = kept.withColumn("_t", event_time("ts")).withWatermark("_t", delay).dropDuplicates(["event_id"])
    agg = (timed.groupBy(F.window("_t", bucket).alias("_w"), "server_id", "event_name")
           .agg(F.count(F.lit(1)).alias("event_count"), F.sum("duration_us").alias("total_duration_us"),
                F.max("duration_us").alias("max_duration_us")))
    return agg.select(F.col("_w.start").cast("timestamp_ntz").alias("bucket_start"), "server_id", "event_name",
                      "event_count", "total_duration_us", "max_duration_us")


def run_stream_event_summary(spark: SparkSession, data_dir: str, store: str | None = None,
                             max_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
    """Run the event summary over the available feed and return the finalised buckets.

    A stream keeps any row of a batch for an id, not the earliest.  So every
    batch of the feed is reduced to what counts first, and then summarised as one
    batch of a second stream.  A batch that is run again after a stop brings only
    ids that the second stream has seen or still needs.
    """
    store = store or new_run_dir(spark, "stream_event_summary")

    def summarise(batch: DataFrame, number: int) -> None:
        kept_events(batch).write.mode("overwrite").parquet(f"{store}/kept/batch-{number:09d}")
        kept = spark.readStream.schema(KEPT_EVENT_SCHEMA).parquet(f"{store}/kept/*")
        run_available(append_parquet(stream_event_summary(kept), f"{store}/event_summary", f"{store}/_checkpoints/event_summary"))
    run_available(stream_table(spark, data_dir, "xevents", max_bytes).writeStream.foreachBatch(summarise)
                  .option("checkpointLocation", f"{store}/_checkpoints/kept").trigger(availableNow=True).start())
    return spark.read.schema(EVENT_SUMMARY_SCHEMA).parquet(f"{store}/event_summary")


EVENT_SUMMARY_SCHEMA = T.StructType([
    T.StructField("bucket_start", T.TimestampNTZType()), T.StructField("server_id", T.LongType()),
    T.StructField("event_name", T.StringType()), T.StructField("event_count", T.LongType()),
    T.StructField("total_duration_us", T.LongType()), T.StructField("max_duration_us", T.LongType()),
])

INGESTED_EVENT_COLUMNS = ["event_id", "server_id", "session_name", "event_name", "ts", "received_at",
                          "event_date", "duration_us", "database_name", "statement_text"]


def ingest_event_batch(spark: SparkSession, batch: DataFrame, store: str) -> None:
    """Parse one micro-batch of raw events into the event table and quarantine.

    Within the batch each event keeps its earliest delivery.  Ids that either
    table has are skipped, whatever their date, which also makes a replayed
    batch after a restart a no-op.  Payloads are parsed once; only those that
    cannot be parsed are carried along.
    """
    parsed = (parse_events(batch.withColumn("_raw", F.col("payload")), {"duration_us": "bigint", "database_name": "string"}, dedupe=False)
              .withColumn("payload", F.when(F.col("is_malformed"), F.col("_raw"))).drop("_raw"))
    events_path, bad_path = f"{store}/xevents", f"{store}/quarantine"
    new = first_deliveries(parsed).withColumn("event_date", F.to_date("ts"))
    for path in (events_path, bad_path):
        if path_exists(spark, path):
            new = new.join(spark.read.parquet(path).select("event_id"), "event_id", "left_anti")
    with staged(new, store) as rows:
        (rows.filter("is_malformed").select(*batch.columns, F.lit("malformed_payload").alias("reason"))
         .write.mode("append").parquet(bad_path))
        append_partitions(rows.filter("not is_malformed").select(*INGESTED_EVENT_COLUMNS), events_path, ["event_date"])


INGESTED_EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("server_id", T.LongType()),
    T.StructField("session_name", T.StringType()), T.StructField("event_name", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()), T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("duration_us", T.LongType()), T.StructField("database_name", T.StringType()),
    T.StructField("statement_text", T.StringType()), T.StructField("event_date", T.DateType()),
])


def run_ingest_xevents(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Ingest the event feed as a stream and return the parsed event table."""
    store = store or new_run_dir(spark, "ingest_xevents")
    stream = stream_table(spark, data_dir, "xevents")
    q = (stream.writeStream.foreachBatch(lambda df, _id: ingest_event_batch(spark, df, store))
         .option("checkpointLocation", f"{store}/_checkpoints/xevents").trigger(availableNow=True).start())
    run_available(q)
    return spark.read.schema(INGESTED_EVENT_SCHEMA).parquet(f"{store}/xevents").select(*INGESTED_EVENT_COLUMNS)
