"""The link-and-load job: plan links, audit them, collect and store.

For every active server: plan the links it needs and reconcile them with the
link catalog, audit the link options, read the server's inventory through its
server link, append the new rows to the inventory history and refresh the
current-state table for the servers that loaded completely.  Every step
writes under ``store``; a rerun with the same ``collected_at`` skips links
already staged and rows already stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schemas, sinks
from fleetlens.operators import inventory as inv
from fleetlens.operators import links as lk
from fleetlens.operators import registry as rg
from fleetlens.operators.collect import collect_fleet
from fleetlens.plans import jobs
from fleetlens.sources.fleet import LinkRead
from fleetlens.sources.tables import read_table

INVENTORY_QUERY = ("SELECT snapshot_at, database_name, size_mb, state, recovery_model, compat_level "
                   "FROM INVENTORY")
INVENTORY_COLUMNS = schemas.DATABASE_SNAPSHOTS


def server_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The planned links that lead to a whole server, not to one of its databases."""
    return planned_links(spark, data_dir).filter(F.col("catalog").isNull() | (F.col("catalog") == "master"))


def planned_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links that the active servers need."""
    servers = read_table(spark, data_dir, "servers")
    targets = rg.select_targets(servers).select("server_id")
    endpoints = lk.parse_endpoints(servers).join(targets, "server_id", "left_semi")
    return lk.plan_links(endpoints, inv.inventory_databases(read_table(spark, data_dir, "database_snapshots")))


def link_and_load_servers(spark: SparkSession, data_dir: str, store: str, read: LinkRead,
                          collected_at: dt.datetime) -> DataFrame:
    """Run the whole job; returns one status row per server link collected.

    ``read`` returns the inventory of the server behind a link, for a database
    ``query_reader`` with ``INVENTORY_QUERY``.
    """
    lk.reconcile_links(planned_links(spark, data_dir), read_table(spark, data_dir, "links")).write.mode("overwrite").parquet(
        f"{store}/link_actions")
    lk.audit_link_options(read_table(spark, data_dir, "links"), read_table(spark, data_dir, "link_options")).write.mode(
        "overwrite").parquet(f"{store}/option_audit")
    stamp = collected_at.strftime("%Y%m%dT%H%M%S")
    declared = schemas.DATABASE_SNAPSHOTS
    rows, status = collect_fleet(spark, server_links(spark, data_dir), read, f"{store}/staging/{stamp}", collected_at, declared)
    batch = rows.select(*declared.names)
    jobs.append_history(spark, f"{store}/inventory_history", batch,
                        key=["server_id", "database_name", "snapshot_at"], time_col="snapshot_at",
                        part_col="snapshot_date")
    per_server = status.groupBy("server_id").agg(F.min(F.col("ok").cast("int")).alias("_all_ok"))
    loaded = per_server.filter(F.col("_all_ok") == 1).select("server_id")
    jobs.refresh_servers(spark, f"{store}/current_inventory", batch, loaded)
    return status.withColumn("collected_at", F.lit(collected_at).cast("timestamp_ntz"))


def current_inventory(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(sinks.latest_version_path(spark, f"{store}/current_inventory"))
