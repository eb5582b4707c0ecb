"""Replication backlog maintained from a stream of change records.

Each command yields a commit record and, once delivered, a delivery record.
Records are deduplicated on (command, kind) in the streaming state, counted
per job, and every micro-batch upserts the changed job totals into a
versioned current-state table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import sinks
from fleetlens.session import new_run_dir
from fleetlens.sources.streams import stream_table
from fleetlens.streaming.common import run_available


def change_records(commands: DataFrame) -> DataFrame:
    """Commit and delivery records of replicated commands."""
    kinds = F.array(
        F.struct(F.lit("commit").alias("kind"), F.col("committed_at").alias("at")),
        F.when(F.col("delivered_at").isNotNull(),
               F.struct(F.lit("delivery").alias("kind"), F.col("delivered_at").alias("at"))))
    return (commands.select("command_id", "server_id", "job_name", F.explode(kinds).alias("_r"))
            .filter(F.col("_r").isNotNull()).select("command_id", "server_id", "job_name", "_r.kind", "_r.at"))


def backlog_totals(records: DataFrame) -> DataFrame:
    """Per job: commits, deliveries and backlog, each record counted once."""
    return (records.dropDuplicates(["command_id", "kind"])
            .groupBy("server_id", "job_name")
            .agg(F.count_if(F.col("kind") == "commit").alias("commits"),
                 F.count_if(F.col("kind") == "delivery").alias("deliveries"))
            .withColumn("backlog", F.col("commits") - F.col("deliveries")))


def upsert_totals(spark: SparkSession, updates: DataFrame, table_dir: str) -> None:
    """Write a new version with the updated jobs replaced and the others kept."""
    current = sinks.latest_version_path(spark, table_dir)
    new = updates.select("server_id", "job_name", "commits", "deliveries", "backlog")
    if current:
        old = spark.read.parquet(current)
        new = old.join(new.select("server_id", "job_name"), ["server_id", "job_name"], "left_anti").unionByName(new)
    sinks.write_new_version(spark, new, table_dir)


def run_stream_replication_backlog(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Maintain the backlog table from the command feed; returns its current version."""
    store = store or new_run_dir(spark, "stream_replication_backlog")
    table = f"{store}/backlog"
    totals = backlog_totals(change_records(stream_table(spark, data_dir, "repl_commands")))
    q = (totals.writeStream.outputMode("update")
         .foreachBatch(lambda df, _id: upsert_totals(spark, df, table))
         .option("checkpointLocation", f"{store}/_checkpoints/backlog").trigger(availableNow=True).start())
    run_available(q)
    return spark.read.parquet(sinks.latest_version_path(spark, table))
