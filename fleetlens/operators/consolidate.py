"""Merging servers, environments and purposes that were registered twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.common import name_key


def surviving_ids(rows: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Old and surviving id of every row: (old_id, new_id).

    Rows whose names are equal but for case and outer spaces are one, and the
    lowest id survives.  Rows with a blank or NULL name each stay alone.
    """
    named = rows.select(F.col(id_col).alias("old_id"), F.nullif(name_key(name_col), F.lit("")).alias("_name"))
    same = Window.partitionBy("_name")
    return (named.filter("_name is not null").select("old_id", F.min("old_id").over(same).alias("new_id"))
            .unionByName(named.filter("_name is null").select("old_id", F.col("old_id").alias("new_id")))
            .distinct())


def with_surviving_id(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The same rows with ``id_col`` replaced by the surviving id; NULL and unknown ids stay.

    Only ids that change take part in the join, so its right side holds one
    row per merged-away registry row, however long the history is.
    """
    moved = ids.filter("old_id <> new_id").select(F.col("old_id").alias(id_col), F.col("new_id").alias("_new"))
    return (rows.join(moved, id_col, "left").withColumn(id_col, F.coalesce("_new", id_col))
            .select(*rows.columns))


def merge_servers(servers: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per surviving server, with ``merged_servers``, the rows it stands for.

    It is active if any merged row is, and registered when the first of them
    was; all else is its own.
    """
    kept = [c for c in servers.columns if c not in ("server_id", "is_active", "registered_at")]
    return (servers.join(ids, servers["server_id"] == ids["old_id"])
            .groupBy("new_id").agg(
                F.count(F.lit(1)).alias("merged_servers"), F.max("is_active").alias("is_active"),
                F.min("registered_at").alias("registered_at"), F.min_by(F.struct(*kept), "server_id").alias("_own"))
            .select(F.col("new_id").alias("server_id"), "_own.*", "is_active", "registered_at", "merged_servers"))
