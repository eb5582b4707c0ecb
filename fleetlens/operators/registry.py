"""Registry of managed servers: lookups, servers, snapshots and audits.

The registry is three small tables - purposes (deployment tiers),
environments (regions) and servers - kept by hand.  These operators add
rows with generated ids, copy and restore the tables, compare versions and
find what manual seeding leaves behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.common import rtrim_key
from fleetlens.session import shared_dir

ISSUES = ("orphan_environment", "orphan_purpose", "blank_name", "duplicate_name",
          "placeholder_user")


class IdClash(ValueError):
    """Rows to insert carry ids that the target already holds."""


def number_rows(rows: DataFrame, order_by: list, position_col: str = "_pos") -> DataFrame:
    """Number rows 1..n in ``order_by`` order without a single-task window.

    The rows are range-partitioned on the order, numbered within each
    partition, and each partition's numbers are shifted by the row counts of
    the partitions before it (one small row per partition).  The locally
    numbered rows are checkpointed, so that rows and partition sizes come from
    one and the same partitioning.  ``order_by`` must be a total order for the
    numbers to be reproducible.
    """
    shared_dir(rows.sparkSession)
    ranged = rows.repartitionByRange(*order_by).withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order_by)).cast("long")).checkpoint()
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # One row per partition: a bounded broadcast.
    out = local.join(F.broadcast(offsets), "_part")
    return (out.withColumn(position_col, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local"))
            .drop("_part", "_local", "_offset"))


def append_with_ids(existing: DataFrame, rows: DataFrame, id_col: str,
                    order_by: list, position_col: str | None = None) -> DataFrame:
    """Give ``rows`` consecutive ids after the largest id in ``existing``.

    New ids run from ``coalesce(max(id), 0) + 1`` in ``order_by`` order.  Rows
    that bring their own id are refused.  Duplicates are kept: registering a
    name twice stores it twice.  Returns the new rows with ids; the caller
    appends them.
    """
    if id_col in rows.columns:
        raise ValueError(f"rows to register must not bring their own {id_col}")
    base = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).first()[0]
    numbered = number_rows(rows, order_by, "_pos")
    out = numbered.withColumn(id_col, F.lit(base) + F.col("_pos"))
    if position_col:
        return out.withColumnRenamed("_pos", position_col)
    return out.drop("_pos")


def compare_tables(before: DataFrame, after: DataFrame) -> DataFrame:
    """Multiset difference in both directions, tagged ``only_before`` / ``only_after``.

    Every column is compared; NULL equals NULL.  Empty means equal.
    """
    cols = before.columns
    after = after.select(*cols)
    left = before.exceptAll(after).withColumn("side", F.lit("only_before"))
    right = after.exceptAll(before).withColumn("side", F.lit("only_after"))
    return left.unionByName(right).select("side", *cols)


def describe_servers(servers: DataFrame, environments: DataFrame, purposes: DataFrame) -> DataFrame:
    """Servers with their environment and purpose names (NULL for orphans).

    The lookups are tiny fixed tables; Spark broadcasts them by their measured
    size, so the server side is never shuffled.
    """
    env = environments.select("environment_id", "environment_name")
    pur = purposes.select("purpose_id", "purpose_name")
    return (servers.join(env, "environment_id", "left")
            .join(pur, "purpose_id", "left")
            .select("server_id", "server_name", "is_active", "environment_id",
                    "environment_name", "purpose_id", "purpose_name"))


def select_targets(servers: DataFrame, server_ids: list[int] | DataFrame | None = None) -> DataFrame:
    """Servers a collection run visits: exactly the given ids, or the active ones if none are given."""
    if isinstance(server_ids, DataFrame):
        return servers.join(server_ids.select("server_id").distinct(), "server_id", "left_semi")
    if not server_ids:
        return servers.filter(F.col("is_active") == F.lit(True))
    return servers.filter(F.col("server_id").isin(list(server_ids)))


def _duplicate_flags(df: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """``row_id`` and a flag for non-blank names shared (ignoring case and
    trailing spaces) with another row.  The count per key is a window over a
    registry table, whose size is the fleet's, not the collected data's."""
    key = rtrim_key(name_col)
    named = key.isNotNull() & (key != "")
    w = Window.partitionBy(key)
    return df.select(F.col(id_col).alias("row_id"),
                     (named & (F.count(F.lit(1)).over(w) > 1)).alias("_dup"), *[c for c in df.columns])


def audit_registry(servers: DataFrame, environments: DataFrame, purposes: DataFrame) -> DataFrame:
    """Orphans, blank names, duplicate names and placeholder logins.

    Returns ``table_name, row_id, issue``.  Names compare as
    ``lower(rtrim(name))`` so leading spaces count; blank names are not also
    duplicates.  Each table is read once: its issues are computed as flags on
    the row and turned into rows with a generator.
    """
    env_ids = environments.select("environment_id", F.lit(True).alias("_env_known")).distinct()
    pur_ids = purposes.select("purpose_id", F.lit(True).alias("_pur_known")).distinct()
    s = (_duplicate_flags(servers, "server_id", "server_name")
         .join(env_ids, "environment_id", "left").join(pur_ids, "purpose_id", "left"))
    blank = F.col("server_name").isNull() | (F.rtrim("server_name") == "")
    issues = F.array(
        F.when(F.col("environment_id").isNotNull() & F.col("_env_known").isNull(), F.lit("orphan_environment")),
        F.when(F.col("purpose_id").isNotNull() & F.col("_pur_known").isNull(), F.lit("orphan_purpose")),
        F.when(blank, F.lit("blank_name")),
        F.when(F.col("_dup"), F.lit("duplicate_name")),
        F.when(F.col("remote_user").isNull() | (F.trim("remote_user") == "") | (F.col("remote_user") == "?"),
               F.lit("placeholder_user")))
    server_issues = s.select(F.lit("servers").alias("table_name"), "row_id", F.explode(issues).alias("issue"))
    lookups = [
        _duplicate_flags(purposes, "purpose_id", "purpose_name").filter("_dup")
        .select(F.lit("purposes").alias("table_name"), "row_id", F.lit("duplicate_name").alias("issue")),
        _duplicate_flags(environments, "environment_id", "environment_name").filter("_dup")
        .select(F.lit("environments").alias("table_name"), "row_id", F.lit("duplicate_name").alias("issue")),
    ]
    out = server_issues.filter(F.col("issue").isNotNull())
    for part in lookups:
        out = out.unionByName(part)
    return out.distinct()


def check_no_id_clash(target: DataFrame, rows: DataFrame, id_col: str, table: str) -> None:
    """Raise ``IdClash`` when any id of ``rows`` already exists in ``target``."""
    clash = rows.select(id_col).join(target.select(id_col), id_col, "left_semi").limit(1).count()
    if clash:
        raise IdClash(f"{table}: ids to restore already exist in the target")


def snapshot_tables(spark: SparkSession, tables: dict[str, DataFrame], destination: str) -> DataFrame:
    """Copy tables (all columns, types and rows) under ``destination``.

    Fails before writing anything when the destination already holds any of
    the tables.  Returns ``table_name, row_count`` read back from the copies.
    """
    from fleetlens.sinks import path_exists
    targets = {name: f"{destination.rstrip('/')}/{name}" for name in tables}
    existing = [name for name, path in targets.items() if path_exists(spark, path)]
    if existing:
        raise FileExistsError(f"snapshot destination already holds: {', '.join(sorted(existing))}")
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(targets[name])
    counts = [spark.read.parquet(targets[name]).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in tables]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def restore_tables(spark: SparkSession, snapshots: dict[str, DataFrame],
                   targets: dict[str, str], columns: dict[str, list[str]],
                   id_cols: dict[str, str]) -> dict[str, DataFrame]:
    """Insert snapshot rows into target tables keeping their ids, parents first.

    ``snapshots`` maps table names (in restore order) to snapshot frames,
    ``targets`` to target folders.  Every table is checked for ids that the
    target already holds before the first write; a clash raises ``IdClash``
    and nothing is written.  Snapshot columns the target does not take are
    ignored.  Returns the restored tables read back from the targets.
    """
    from fleetlens.sinks import path_exists
    current = {}
    for name, snap in snapshots.items():
        path = targets[name]
        if path_exists(spark, path):
            target = spark.read.parquet(path)
            check_no_id_clash(target, snap, id_cols[name], name)
            current[name] = True
    for name, snap in snapshots.items():
        snap.select(*columns[name]).write.mode("append").parquet(targets[name])
    return {name: spark.read.parquet(targets[name]) for name in snapshots}
