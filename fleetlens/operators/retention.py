"""What monitoring history is still needed once its keep period is over."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.common import name_key


def without_repeats(rows: DataFrame, key: str | None = None, best: Column | None = None) -> DataFrame:
    """One row per ``key``, that with the greatest ``best``; without a key, one of each set of equal rows.

    Ties are broken by the other columns, so another run picks the same row.
    """
    if key is None:
        return rows.dropDuplicates()
    rest = [c for c in rows.columns if c != key]
    return rows.groupBy(key).agg(F.max_by(F.struct(*rest), F.struct(best, *rest)).alias("_r")).select(key, "_r.*").select(*rows.columns)


def mark_needed_snapshots(snapshots: DataFrame) -> DataFrame:
    """Add ``needed``: the row belongs to its server's latest snapshot, the current inventory."""
    latest = snapshots.groupBy("server_id").agg(F.max("snapshot_at").alias("_latest"))
    return (snapshots.join(latest, "server_id").withColumn("needed", F.col("snapshot_at") == F.col("_latest")).drop("_latest"))


def mark_needed_backups(backups: DataFrame, cutoff: Column) -> DataFrame:
    """Add ``needed``: a restore to any moment since ``cutoff`` may start from this backup or go through it.

    Such a restore starts from the last full backup finished before the cutoff
    (the anchor) or from a later one.  A database without an anchor needs no old backup.
    """
    anchor = ((F.col("finished_at") < cutoff) & (F.col("backup_type") == "D") & ~F.col("is_copy_only")
              & (F.col("finished_at") >= F.col("started_at")))
    keyed = backups.withColumn("_db", name_key("database_name"))
    anchors = keyed.filter(anchor).groupBy("server_id", "_db").agg(F.max("finished_at").alias("_anchor"))
    return (keyed.join(anchors, ["server_id", "_db"], "left")
            .withColumn("needed", F.coalesce(F.col("finished_at") >= F.col("_anchor"), F.lit(False))).drop("_db", "_anchor"))
