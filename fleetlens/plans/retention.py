"""Moving monitoring history past its keep period into archive tables."""

from __future__ import annotations

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens import schemas, sinks
from fleetlens.functions.common import micros_between, ts_lit
from fleetlens.operators import retention as rt
from fleetlens.plans.jobs import merge_partitions
from fleetlens.plans.nightly import FEEDS
from fleetlens.session import new_run_dir
from fleetlens.sources.tables import read_table

# Columns that tell the rows of a feed apart; rows equal in them are copies.
ROW_KEYS = {"database_snapshots": ["server_id", "database_name", "snapshot_at"], "backups": ["backup_id"],
            "xevents": ["event_id"], "repl_commands": ["command_id"]}
FATES = ["recent", "needed", "archived"]


class RowsMissing(RuntimeError):
    """Rows that were read are neither in the kept nor in the archive tables."""


def _marked(spark: SparkSession, data_dir: str, feed: str, cutoff) -> DataFrame:
    """The rows of a feed without repeats, with ``needed``."""
    rows = read_table(spark, data_dir, feed)
    if feed == "database_snapshots":
        return rt.mark_needed_snapshots(rt.without_repeats(rows))
    if feed == "backups":
        return rt.mark_needed_backups(rt.without_repeats(rows), cutoff)
    if feed == "xevents":
        return rt.without_repeats(rows, "event_id", micros_between("received_at", ts_lit("1970-01-01"))).withColumn("needed", F.lit(False))
    return rt.without_repeats(rows, "command_id", F.col("delivered_at")).withColumn("needed", F.col("delivered_at").isNull())


def apply_retention(spark: SparkSession, data_dir: str, store: str | None = None, archive: str | None = None,
                    cutoff: str = "2026-12-02 00:00:00") -> DataFrame:
    """Split the history at ``cutoff``; one row per feed and day says what became of the rows read.

    ``store``, a new folder, gets the kept rows as tables named like the old
    ones, so that reports and the next run can read it.  Old rows that nothing
    needs are merged into ``archive``, by day; it may be shared by all runs.
    The old tables stay as they are.  The report is written last: a folder
    that has one is complete.  After a stop, start again with another folder;
    rows that the archive has already are not stored twice.
    """
    store = store.rstrip("/") if store else new_run_dir(spark, "apply_retention")
    archive = archive.rstrip("/") if archive else f"{store}/archive"
    limit, parts = ts_lit(cutoff), []
    with ExitStack() as stack:
        for feed, key in ROW_KEYS.items():
            at, day = F.col(FEEDS[feed]), F.to_date(FEEDS[feed]).alias("day")
            fate = F.when(at >= limit, "recent").when(F.col("needed"), "needed").otherwise("archived").alias("fate")
            columns = schemas.TABLES[feed].names
            rows = stack.enter_context(sinks.staged(_marked(spark, data_dir, feed, limit).select(*columns, day, fate), store))
            rows.filter("fate <> 'archived'").select(*columns).write.parquet(f"{store}/{feed}.parquet")
            merge_partitions(spark, rows.filter("fate = 'archived'").drop("fate"), f"{archive}/{feed}",
                             T.StructType([*schemas.TABLES[feed], T.StructField("day", T.DateType())]), "day", None, store=store)
            read = read_table(spark, data_dir, feed)
            _check_complete(read, [f"{store}/{feed}.parquet", f"{archive}/{feed}"], key)
            parts += [rows.select(F.lit(feed).alias("feed"), "day", "fate"), read.select(F.lit(feed), day, F.lit("read"))]
        counts = reduce(DataFrame.union, parts).groupBy("feed", "day").agg(
            *[F.count_if(F.col("fate") == f).alias(f) for f in ["read", *FATES]])
        counts.select("feed", "day", F.col("read").alias("rows_read"),
                      F.expr("read - recent - needed - archived").alias("repeats"), *FATES).write.parquet(f"{store}/report")
    return spark.read.parquet(f"{store}/report")


def _check_complete(read: DataFrame, stored: list[str], key: list[str]) -> None:
    """Raise an error if a row read is in none of the ``stored`` tables."""
    spark = read.sparkSession
    found = reduce(DataFrame.union, [spark.read.parquet(p).select(*key) for p in stored if sinks.path_exists(spark, p)])
    lost = read.select(*key).join(found, key, "left_anti").limit(1).collect()
    if lost:
        raise RowsMissing(f"neither kept nor archived: {lost[0].asDict()}")
