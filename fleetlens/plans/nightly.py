"""The nightly load of all monitoring feeds, with an account of every row read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import sinks
from fleetlens.plans import jobs
from fleetlens.session import new_run_dir
from fleetlens.sources.tables import read_table
from fleetlens.streaming.events import ingest_event_batch

# Each feed with the time that gives a row its day.
FEEDS = {"database_snapshots": "snapshot_at", "backups": "finished_at", "xevents": "received_at",
         "perf_counters": "ts", "repl_commands": "committed_at"}
COUNTS = ["rows_read", "set_aside", "stored"]


def _per_day(rows: DataFrame, feed: str, count: str) -> DataFrame:
    """Rows of a feed by day, as one of ``COUNTS``; the others are zero."""
    counts = [(F.count(F.lit(1)) if c == count else F.lit(0).cast("long")).alias(c) for c in COUNTS]
    return rows.groupBy(F.lit(feed).alias("feed"), F.to_date(FEEDS[feed]).alias("day")).agg(*counts)


def nightly_fleet_load(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load the five feeds into their tables; one row per feed and day says what became of the rows read.

    ``<store>/<feed>/<feed>`` holds the good rows and ``<store>/<feed>/quarantine``
    the bad ones.  ``<store>/load_log`` gets the report once all feeds are in.
    What a load stored is what the tables hold beyond the earlier entries of
    the log.  So a load that is started again after a stop accounts for the
    stopped one too, and loading the same feeds again stores nothing.
    """
    store = store.rstrip("/") if store else new_run_dir(spark, "nightly_fleet_load")
    jobs.ingest_inventory_snapshots(spark, data_dir, f"{store}/database_snapshots")
    jobs.ingest_backups(spark, data_dir, f"{store}/backups")
    jobs.ingest_perf_counters(spark, data_dir, f"{store}/perf_counters")
    jobs.ingest_repl_commands(spark, data_dir, f"{store}/repl_commands")
    ingest_event_batch(spark, read_table(spark, data_dir, "xevents"), f"{store}/xevents")

    parts = []
    for feed in FEEDS:
        parts.append(_per_day(read_table(spark, data_dir, feed), feed, "rows_read"))
        for name, count in ((feed, "stored"), ("quarantine", "set_aside")):
            if sinks.path_exists(spark, path := f"{store}/{feed}/{name}"):
                parts.append(_per_day(spark.read.parquet(path), feed, count))
    log, load_id = f"{store}/load_log", sinks.new_token()
    if sinks.path_exists(spark, log):
        parts.append(spark.read.parquet(log).select(
            "feed", "day", F.lit(0).cast("long").alias("rows_read"), *[(-F.col(c)).alias(c) for c in COUNTS[1:]]))
    report = (reduce(DataFrame.unionByName, parts).groupBy("feed", "day").agg(*[F.sum(c).alias(c) for c in COUNTS])
              .filter("rows_read > 0")
              .select(F.lit(load_id).alias("load_id"), "feed", "day", "rows_read",
                      F.expr("rows_read - set_aside - stored").alias("repeats"), "set_aside", "stored"))
    report.write.mode("append").parquet(log)
    return spark.read.parquet(log).filter(F.col("load_id") == load_id).drop("load_id")
