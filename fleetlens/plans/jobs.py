"""Jobs that store results: ingestion, history appends, state refreshes and
registry maintenance.

Every job writes under a ``store`` folder.  When the caller gives none, a
fresh run folder under the shared folder named by ``spark.checkpoint.dir``
is used.  Jobs are safe to rerun: partitioned tables are replaced partition
by partition, appends skip what is already stored, and whole-table
replacements go to a new version folder, never over the version being read.
The returned DataFrame is read back from what was written.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens import schemas, sinks
from fleetlens.functions.common import name_key, ts_lit
from fleetlens.operators import backups as bk
from fleetlens.operators import consolidate as cs
from fleetlens.operators import inventory as inv
from fleetlens.operators import metrics as mt
from fleetlens.operators import registry as rg
from fleetlens.session import new_run_dir
from fleetlens.sources.tables import read_table


def _store(spark: SparkSession, store: str | None, job: str) -> str:
    return store.rstrip("/") if store else new_run_dir(spark, job)


def _with(schema: T.StructType, *extra: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(n, t, True) for n, t in extra])


def _read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _stage(spark: SparkSession, df: DataFrame, store: str, name: str) -> DataFrame:
    """Materialise ``df`` under the store so later writes cannot change it."""
    path = f"{store}/_staging/{name}-{sinks.new_token()}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# --------------------------------------------------------------- ingestion

BACKUP_TABLE = _with(schemas.BACKUPS, ("finish_date", T.DateType()))


def ingest_backups(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Clean, deduplicated backup history partitioned by finish date.

    Rows that cannot be true (finish before start, size not positive,
    unknown type) go to ``quarantine`` with a reason; good rows go to
    ``backups``.  Rows are merged into those already stored for the same day,
    so a day may arrive in parts, and a rerun or a restart after a stop leaves
    the same table.
    """
    store = _store(spark, store, "ingest_backups")
    raw = read_table(spark, data_dir, "backups")
    reason = (F.when(F.col("finished_at") < F.col("started_at"), F.lit("finished_before_start"))
              .when(~(F.col("size_bytes") > 0) | F.col("size_bytes").isNull(), F.lit("size_not_positive"))
              .when(~F.col("backup_type").isin("D", "I", "L") | F.col("backup_type").isNull(),
                    F.lit("unknown_backup_type")))
    tagged = raw.withColumn("reason", reason).withColumn("finish_date", F.to_date("finished_at"))
    merge_partitions(spark, tagged.filter(F.col("reason").isNotNull()), f"{store}/quarantine",
                     _with(BACKUP_TABLE, ("reason", T.StringType())), "finish_date", None, store=store)
    merge_partitions(spark, tagged.filter(F.col("reason").isNull()).drop("reason"), f"{store}/backups",
                     BACKUP_TABLE, "finish_date", None, store=store)
    return _read_partitioned(spark, f"{store}/backups", BACKUP_TABLE).select(*BACKUP_TABLE.names)


SNAPSHOT_TABLE = _with(schemas.DATABASE_SNAPSHOTS, ("db_key", T.StringType()), ("snapshot_date", T.DateType()))


def ingest_inventory_snapshots(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Inventory snapshots without repeats, with a join key, by snapshot date.

    ``db_key`` is the lower-cased, trimmed database name used to match other
    sources.  Rows are merged into those already stored for the same date, so
    servers may deliver at different times, and a rerun changes nothing.
    """
    store = _store(spark, store, "ingest_inventory_snapshots")
    rows = (read_table(spark, data_dir, "database_snapshots")
            .withColumn("db_key", name_key("database_name"))
            .withColumn("snapshot_date", F.to_date("snapshot_at")))
    merge_partitions(spark, rows, f"{store}/database_snapshots", SNAPSHOT_TABLE, "snapshot_date", None, store=store)
    return _read_partitioned(spark, f"{store}/database_snapshots", SNAPSHOT_TABLE).select(*SNAPSHOT_TABLE.names)


COUNTER_TABLE = _with(schemas.PERF_COUNTERS, ("sample_date", T.DateType()))


def merge_partitions(spark: SparkSession, incoming: DataFrame, path: str, schema: T.StructType,
                     part_col: str, key: str | None, prefer: str | None = None, store: str | None = None) -> None:
    """Merge ``incoming`` rows into the partitions of ``path`` they touch.

    Only the touched partitions are read (their values, one per day of the
    batch, are literals in the scan's partition filter), combined with the new
    rows and reduced to one row per ``key``, or without a key to one of each
    set of equal rows.  With ``prefer`` the row with the
    latest value of that column wins, and one with a value over one without,
    whatever the order of batches; otherwise rows with one key are copies.  The
    merged partitions are staged first and then replace the old ones, so the
    table being read is never overwritten in the same job.
    """
    new = incoming
    if sinks.path_exists(spark, path):
        touched = [r[0] for r in incoming.select(part_col).distinct().collect()]
        old = (spark.read.schema(schema).parquet(path)
               .filter(F.col(part_col).isin(touched) | (F.col(part_col).isNull() & F.lit(None in touched))))
        combined = new.unionByName(old.select(*new.columns))
    else:
        combined = new
    if prefer:
        rest = [c for c in new.columns if c not in (key, prefer)]
        merged = combined.groupBy(key).agg(F.max(F.struct(prefer, *rest)).alias("_r")).select(key, "_r.*")
    else:
        merged = combined.dropDuplicates([key] if key else None)
    with sinks.staged(merged.select(*schema.names), store or path + "_work") as rows:
        sinks.replace_partitions(rows, path, [part_col])


def ingest_perf_counters(spark: SparkSession, data_dir: str, store: str | None = None,
                         incoming: DataFrame | None = None) -> DataFrame:
    """Counter samples, one row per sample, partitioned by sample date.

    Late and out-of-order samples land in the partition of their own ``ts``
    and are merged into it without duplicates, so the stored table depends
    only on the set of samples received, not on file order or reruns.
    """
    store = _store(spark, store, "ingest_perf_counters")
    rows = incoming if incoming is not None else read_table(spark, data_dir, "perf_counters")
    # Rows with one sample_id are copies, so the merge's one-row-per-key
    # reduction also removes repeats; no separate dedupe shuffle is needed.
    rows = rows.withColumn("sample_date", F.to_date("ts"))
    merge_partitions(spark, rows, f"{store}/perf_counters", COUNTER_TABLE, "sample_date", "sample_id", store=store)
    return _read_partitioned(spark, f"{store}/perf_counters", COUNTER_TABLE).select(*COUNTER_TABLE.names)


COMMAND_TABLE = _with(schemas.REPL_COMMANDS, ("commit_date", T.DateType()), ("clock_skew", T.BooleanType()))


def ingest_repl_commands(spark: SparkSession, data_dir: str, store: str | None = None,
                         incoming: DataFrame | None = None) -> DataFrame:
    """Replicated commands by commit date, upserted on ``command_id``.

    A later record of a command (typically with its ``delivered_at`` filled
    in) replaces the stored one.  ``clock_skew`` flags deliveries stamped
    before their commit.
    """
    store = _store(spark, store, "ingest_repl_commands")
    rows = incoming if incoming is not None else read_table(spark, data_dir, "repl_commands")
    rows = (rows.withColumn("commit_date", F.to_date("committed_at"))
            .withColumn("clock_skew", F.coalesce(F.col("delivered_at") < F.col("committed_at"), F.lit(False))))
    merge_partitions(spark, rows, f"{store}/repl_commands", COMMAND_TABLE, "commit_date", "command_id",
                     prefer="delivered_at", store=store)
    return _read_partitioned(spark, f"{store}/repl_commands", COMMAND_TABLE).select(*COMMAND_TABLE.names)


def store_counter_summaries(spark: SparkSession, counters: DataFrame, store: str) -> None:
    """Summarise all samples of some days; days that are stored already are replaced."""
    sinks.replace_partitions(mt.counter_summaries(counters), f"{store}/counter_summaries", ["day"])


def counter_history(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Percentiles of every gauge counter per week and over all days, from stored daily summaries."""
    store = _store(spark, store, "counter_history")
    store_counter_summaries(spark, read_table(spark, data_dir, "perf_counters"), store)
    summaries = spark.read.parquet(f"{store}/counter_summaries")
    days = summaries.select("day").distinct()
    monday = F.date_trunc("WEEK", "day").cast("date")
    weeks = days.select(F.lit("week").alias("span"), monday.alias("from_day"), F.date_add(monday, 6).alias("to_day")).distinct()
    every = days.agg(F.min("day").alias("from_day"), F.max("day").alias("to_day")).select(F.lit("all").alias("span"), "from_day", "to_day")
    return mt.span_percentiles(summaries, weeks.unionByName(every))


# ------------------------------------------------------- collection state

class ConflictingRows(ValueError):
    """A batch holds two different rows with one key."""


def append_history(spark: SparkSession, history_path: str, batch: DataFrame, key="backup_id",
                   time_col: str = "finished_at", part_col: str = "finish_date") -> DataFrame:
    """Append the batch rows not stored yet to a partitioned history table.

    Fails before writing when the batch holds two different rows with one
    key.  Stored rows win.  The rows to append are staged first, so the
    returned DataFrame stays the set that was appended, and running the same
    batch again appends nothing.
    """
    if bk.find_conflicts(batch, key).limit(1).count():
        raise ConflictingRows(f"batch holds different rows with the same {key}")
    columns = batch.columns
    history = spark.read.parquet(history_path) if sinks.path_exists(spark, history_path) else None
    rows = batch.dropDuplicates() if history is None else bk.rows_to_append(history, batch, key)
    staged = _stage(spark, rows, history_path + "_work", "append")
    sinks.append_partitions(staged.withColumn(part_col, F.to_date(time_col)), history_path, [part_col])
    return staged.select(*columns)


def refresh_servers(spark: SparkSession, table_dir: str, fresh: DataFrame, loaded: DataFrame) -> DataFrame:
    """Replace the current-state rows of the servers that were just loaded.

    ``table_dir`` is a versioned table of current inventory rows.  Loaded
    servers get exactly their fresh rows (none if they returned nothing);
    every other server keeps its rows.  The result is written as a new
    version and returned from it.
    """
    current_path = sinks.latest_version_path(spark, table_dir)
    loaded_ids = loaded.select("server_id").distinct()
    fresh_rows = fresh.join(loaded_ids, "server_id", "left_semi")
    if current_path:
        current = spark.read.parquet(current_path)
        kept = current.join(loaded_ids, "server_id", "left_anti")
        new_state = kept.unionByName(fresh_rows.select(*current.columns))
    else:
        new_state = fresh_rows
    path = sinks.write_new_version(spark, new_state, table_dir)
    return spark.read.parquet(path)


def database_attribute_history(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stored attribute history of every database, from all weekly inventory runs merged one after another."""
    table = f"{_store(spark, store, 'database_attribute_history')}/history"
    snapshots = read_table(spark, data_dir, "database_snapshots")
    monday = F.date_trunc("week", "snapshot_at").cast("timestamp_ntz")
    weeks = [r[0] for r in snapshots.select(monday.alias("week")).distinct().orderBy("week").collect()]
    for week in weeks or [dt.datetime(1970, 1, 1)]:
        history = merge_attribute_history(spark, table, snapshots.filter(
            (F.col("snapshot_at") >= ts_lit(week)) & (F.col("snapshot_at") < ts_lit(week + dt.timedelta(days=7)))))
    return history


def merge_attribute_history(spark: SparkSession, table_dir: str, run: DataFrame) -> DataFrame:
    """Merge one inventory run into a stored attribute history; returns the history.

    Runs may come late or again: the history depends only on the set of runs
    merged.  Written as a new version of the versioned table, which also
    stores when each state was seen.
    """
    current_path = sinks.latest_version_path(spark, table_dir)
    history = spark.read.parquet(current_path) if current_path else None
    path = sinks.write_new_version(spark, inv.merge_attribute_history(history, run), table_dir)
    return spark.read.parquet(path).drop("seen_at")


# ---------------------------------------------------------------- registry

REGISTRY_ORDER = ["purposes", "environments", "servers"]
REGISTRY_IDS = {"purposes": "purpose_id", "environments": "environment_id", "servers": "server_id"}


def register_lookup_values(spark: SparkSession, table_dir: str, new_rows: DataFrame,
                           id_col: str = "purpose_id", name_col: str = "purpose_name",
                           tie_col: str | None = None) -> DataFrame:
    """Append lookup values with consecutive ids after the current maximum.

    Ids follow the byte order of the new names (then ``tie_col``).  Repeats
    are stored, not merged.  Rows that bring an id are refused before
    anything is written.  Returns the whole lookup after the append.
    """
    if id_col in new_rows.columns:
        raise ValueError(f"new lookup rows must not bring their own {id_col}")
    existing = spark.read.parquet(table_dir)
    order = [F.col(name_col)] + ([F.col(tie_col)] if tie_col else [])
    numbered = rg.append_with_ids(existing, new_rows, id_col, order)
    numbered.select(*existing.columns).write.mode("append").parquet(table_dir)
    return spark.read.parquet(table_dir)


def register_servers(spark: SparkSession, registry_dir: str, batch: DataFrame, environments: DataFrame,
                     purposes: DataFrame, audit_dir: str, tie_col: str | None = None) -> DataFrame:
    """Register a batch of servers: generate ids, append, and audit the new rows.

    Ids run consecutively after the registry's maximum in order of
    ``registered_at``, ``server_name`` (byte order) and ``tie_col``.  Blank
    names, repeats and orphan references are stored as given; their audit
    issues are written to ``audit_dir``.  Returns the new rows with their id
    and 1-based registration position.
    """
    if "server_id" in batch.columns:
        raise ValueError("servers to register must not bring their own server_id")
    registry = spark.read.parquet(registry_dir)
    order = [F.col("registered_at"), F.col("server_name")] + ([F.col(tie_col)] if tie_col else [])
    numbered = rg.append_with_ids(registry, batch, "server_id", order, position_col="registered_in_order")
    staged = _stage(spark, numbered, registry_dir + "_work", "register")
    staged.select(*registry.columns).write.mode("append").parquet(registry_dir)
    full = spark.read.parquet(registry_dir)
    issues = rg.audit_registry(full, environments, purposes).filter(F.col("table_name") == "servers")
    issues.join(staged.select(F.col("server_id").alias("row_id")), "row_id", "left_semi").write.mode(
        "append").parquet(audit_dir)
    return staged.select("server_id", "registered_in_order", "environment_id", "purpose_id", "server_name",
                         "is_active", "remote_user", "registered_at")


HISTORY_TABLES = {"database_snapshots": "snapshots", "backups": "backups", "xevents": "events",
                  "perf_counters": "samples", "repl_commands": "commands"}


def consolidate_registry(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge double registrations and move all monitoring history to the surviving servers.

    Writes a new folder of tables, named like the old ones so that any report
    can read it, and leaves the old tables as they are.  ``surviving_servers``
    maps old to surviving ids.  The report, one row per surviving server with
    its history counts, is written last: a folder that has one is complete.
    """
    store = _store(spark, store, "consolidate_registry")

    def write(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{store}/{name}.parquet")
        return spark.read.parquet(f"{store}/{name}.parquet")
    servers = read_table(spark, data_dir, "servers")
    for name, id_col, name_col in (("environments", "environment_id", "environment_name"),
                                   ("purposes", "purpose_id", "purpose_name")):
        rows = read_table(spark, data_dir, name)
        ids = cs.surviving_ids(rows, id_col, name_col)
        write(rows.join(ids.filter("old_id <> new_id"), rows[id_col] == F.col("old_id"), "left_anti"), name)
        servers = cs.with_surviving_id(servers, ids, id_col)
    ids = write(cs.surviving_ids(servers, "server_id", "server_name"), "surviving_servers")
    merged = write(cs.merge_servers(servers, ids), "servers")
    moved = [write(cs.with_surviving_id(read_table(spark, data_dir, name), ids, "server_id"), name)
             .select("server_id", F.lit(count).alias("feed")) for name, count in HISTORY_TABLES.items()]
    counts = reduce(DataFrame.unionByName, moved).groupBy("server_id").agg(
        *[F.count_if(F.col("feed") == count).alias(count) for count in HISTORY_TABLES.values()])
    return write(merged.join(counts, "server_id", "left").select(
        "server_id", "merged_servers", "environment_id", "purpose_id", "is_active", "registered_at",
        *[F.coalesce(count, F.lit(0).cast("long")).alias(count) for count in HISTORY_TABLES.values()]), "report")


def snapshot_registry(spark: SparkSession, data_dir: str, destination: str | None = None) -> DataFrame:
    """Copy purposes, environments and servers into a new snapshot namespace."""
    destination = _store(spark, destination, "snapshot_registry")
    tables = {name: read_table(spark, data_dir, name) for name in REGISTRY_ORDER}
    return rg.snapshot_tables(spark, tables, destination)


RESTORE_COLUMNS = {
    "purposes": schemas.PURPOSES.names,
    "environments": schemas.ENVIRONMENTS.names,
    "servers": schemas.REGISTRY_SERVER_COLUMNS,
}


def restore_registry(spark: SparkSession, snapshots: dict[str, DataFrame], target_root: str) -> dict[str, DataFrame]:
    """Restore the registry tables from a snapshot, keeping ids, parents first."""
    targets = {name: f"{target_root.rstrip('/')}/{name}" for name in REGISTRY_ORDER}
    ordered = {name: snapshots[name] for name in REGISTRY_ORDER}
    return rg.restore_tables(spark, ordered, targets, RESTORE_COLUMNS, REGISTRY_IDS)


def restore_registry_from(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Restore the stored registry into fresh empty tables; returns the servers."""
    store = _store(spark, store, "restore_registry")
    snaps = {name: read_table(spark, data_dir, name) for name in REGISTRY_ORDER}
    restored = restore_registry(spark, snaps, f"{store}/restored")
    return restored["servers"].select(*schemas.REGISTRY_SERVER_COLUMNS)


def backup_and_restore_registry(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Snapshot the registry, restore it into empty tables and verify the round trip.

    Returns ``table_name, source_rows, restored_rows, differences`` where
    ``differences`` counts the multiset difference in both directions.
    """
    store = _store(spark, store, "backup_and_restore_registry")
    snapshot_registry(spark, data_dir, f"{store}/snapshot")
    snaps = {name: spark.read.parquet(f"{store}/snapshot/{name}") for name in REGISTRY_ORDER}
    restored = restore_registry(spark, snaps, f"{store}/restored")
    # One plan for all nine counts: each side contributes a one-row count,
    # and the counts are summed per table, so the checks run as one job.
    zero = F.lit(0).cast("long")
    parts = []
    for name in REGISTRY_ORDER:
        cols = RESTORE_COLUMNS[name]
        src = read_table(spark, data_dir, name).select(*cols)
        dst = restored[name].select(*cols)
        sides = {"source_rows": src, "restored_rows": dst, "differences": rg.compare_tables(src, dst)}
        for measure, df in sides.items():
            parts.append(df.agg(*[(F.count(F.lit(1)) if m == measure else zero).alias(m) for m in sides])
                         .select(F.lit(name).alias("table_name"), *sides))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.groupBy("table_name")
            .agg(*[F.sum(m).cast("long").alias(m) for m in ("source_rows", "restored_rows", "differences")]))
