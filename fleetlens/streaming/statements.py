"""The most frequent statement shapes of the live event feed, in bounded space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.events import parse_events, statements
from fleetlens.session import new_run_dir
from fleetlens.sinks import path_exists
from fleetlens.sources.streams import stream_table
from fleetlens.streaming.common import run_available

# Counters kept.  A count is too low by at most one in so many of all events.
COUNTERS = 8_000
# Shapes from this share of all events on are listed.  Those above 0.1 % always are, those below 0.05 % never.
LISTED = 0.00075


def add_counts(kept: DataFrame | None, counts: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Merge new counts per shape into the kept ones: (shape, n), at most ``counters`` rows, and one total row.

    If there are more shapes than counters, all give up as much as the first one
    that does not fit has.  What is given up is shared by over ``counters``
    shapes, so it never adds up to more than one in ``counters`` of the events,
    whatever the order of batches.  The total row has a NULL shape, the number
    of events as ``n`` and what was given up so far as ``missed``.
    """
    rows = counts.select("shape", "n")
    events, missed = rows.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0], 0
    if kept is not None:
        before = kept.filter("shape is null").first()
        events, missed = events + before.n, before.missed
        rows = rows.unionByName(kept.filter("shape is not null").select("shape", "n"))
    merged = rows.groupBy("shape").agg(F.sum("n").alias("n"))
    largest = merged.orderBy(F.desc("n"), "shape").limit(counters + 1).agg(F.count(F.lit(1)).alias("shapes"), F.min("n").alias("n")).first()
    given_up = largest.n if largest.shapes > counters else 0
    totals = merged.sparkSession.createDataFrame([(None, events, missed + given_up)], "shape string, n long, missed long")
    left = merged.select("shape", (F.col("n") - given_up).alias("n"), F.lit(0).cast("long").alias("missed")).filter("n > 0")
    return left.unionByName(totals)


def frequent_statements(kept: DataFrame, share: float = LISTED) -> DataFrame:
    """Shapes that make up at least ``share`` of all events: shape, estimated_count (never too low), total_events."""
    total = kept.filter("shape is null").first()
    estimate = F.col("n") + total.missed
    return (kept.filter("shape is not null").filter(estimate >= share * total.n)
            .select("shape", estimate.alias("estimated_count"), F.lit(total.n).cast("long").alias("total_events")))


def run_stream_frequent_statements(spark: SparkSession, data_dir: str, store: str | None = None,
                                   max_bytes: int | None = None, counters: int = COUNTERS) -> DataFrame:
    """Take in the available feed and return the frequent statement shapes so far; every delivery counts.

    Each batch writes the counters after it under its own number, from those of
    the batch before, so a batch that runs again after a stop changes nothing.
    """
    store = store or new_run_dir(spark, "stream_frequent_statements")
    feed = stream_table(spark, data_dir, "xevents", **({"max_bytes": max_bytes} if max_bytes else {}))
    shapes = statements(parse_events(feed, {}, dedupe=False)).select("shape")

    def path(batch: int) -> str:
        return f"{store}/counters/after-{batch:09d}"

    def keep(batch: DataFrame, number: int) -> None:
        counts = batch.groupBy("shape").agg(F.count(F.lit(1)).alias("n"))
        kept = spark.read.parquet(path(number - 1)) if number and path_exists(spark, path(number - 1)) else None
        add_counts(kept, counts.checkpoint(), counters).coalesce(1).write.mode("overwrite").parquet(path(number))
        last.append(number)
    last: list[int] = []
    run_available(shapes.writeStream.foreachBatch(keep).option("checkpointLocation", f"{store}/_checkpoints/statements")
                  .trigger(availableNow=True).start())
    number = last[-1] if last else 0
    while path_exists(spark, path(number + 1)):             # nothing new: results of earlier runs
        number += 1
    return frequent_statements(spark.read.parquet(path(number)))
