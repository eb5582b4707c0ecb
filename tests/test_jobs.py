"""Storing jobs: late merges, upserts, incremental history and reruns."""

import datetime as dt
import os

from pyspark.sql import functions as F

import compare
from fleetlens import schemas, sinks
from fleetlens.operators import inventory as inv
from fleetlens.plans import jobs, nightly
from fleetlens.plans.reference import reference_sql
from fleetlens.sources.tables import read_table
from fleetlens.streaming import events


def test_counter_ingest_merges_late_rows_without_repeats(spark, data_root, scratch):
    path = os.path.join(data_root, "sf0.001")
    rows = read_table(spark, path, "perf_counters")
    cut = rows.agg(F.expr("percentile_approx(sample_id, 0.5)")).first()[0]
    early = rows.filter(F.col("sample_id") <= cut)
    # The second delivery repeats part of the first and brings the rest late.
    late = rows.filter(F.col("sample_id") > cut - 50)
    jobs.ingest_perf_counters(spark, path, scratch, incoming=early)
    out = jobs.ingest_perf_counters(spark, path, scratch, incoming=late)
    assert compare.diff(out, compare.duck(reference_sql("ingest_perf_counters"), path)) == []
    stored = out.count()
    # A reader must list the table again after a merge replaced partitions.
    again = jobs.ingest_perf_counters(spark, path, scratch, incoming=late)
    assert again.count() == stored


def test_command_ingest_upserts_later_deliveries(spark, scratch):
    t = dt.datetime(2026, 12, 1)
    first = spark.createDataFrame([(1, 1, "j", "a", t, None), (2, 1, "j", "a", t, t)], schemas.REPL_COMMANDS)
    later = spark.createDataFrame([(1, 1, "j", "a", t, t + dt.timedelta(seconds=5))], schemas.REPL_COMMANDS)
    jobs.ingest_repl_commands(spark, None, scratch, incoming=first)
    out = {r.command_id: r for r in jobs.ingest_repl_commands(spark, None, scratch, incoming=later).collect()}
    assert len(out) == 2 and out[1].delivered_at == t + dt.timedelta(seconds=5) and not out[1].clock_skew


def test_attribute_history_merged_run_by_run_equals_batch(spark, data_root, scratch):
    path = os.path.join(data_root, "sf0.001")
    snaps = read_table(spark, path, "database_snapshots").dropDuplicates()
    weeks = snaps.select(F.date_trunc("week", "snapshot_at").alias("w")).distinct().orderBy("w").collect()
    table = os.path.join(scratch, "history")
    for week in weeks:
        run = snaps.filter(F.date_trunc("week", "snapshot_at") == F.lit(week.w))
        out = jobs.merge_attribute_history(spark, table, run)
    want = inv.database_attribute_history(snaps)
    assert compare.diff(out.select(*want.columns), want.toPandas()) == []
    # Merging the last run again changes nothing.
    again = jobs.merge_attribute_history(spark, table, run)
    assert compare.diff(again.select(*want.columns), want.toPandas()) == []


def test_backup_ingest_rerun_leaves_same_table(spark, data_root, scratch):
    path = os.path.join(data_root, "sf0.001")
    first = jobs.ingest_backups(spark, path, scratch).count()
    second = jobs.ingest_backups(spark, path, scratch)
    assert second.count() == first
    bad = spark.read.parquet(os.path.join(scratch, "quarantine"))
    assert bad.filter(F.col("reason").isNull()).count() == 0


def test_versioned_writes_keep_the_version_being_read(spark, scratch):
    df = spark.createDataFrame([(1,)], "x int")
    p1 = sinks.write_new_version(spark, df, os.path.join(scratch, "t"))
    p2 = sinks.write_new_version(spark, df.union(df), os.path.join(scratch, "t"))
    assert p1 != p2 and spark.read.parquet(p1).count() == 1
    assert sinks.latest_version_path(spark, os.path.join(scratch, "t")) == p2


def test_backups_of_one_day_may_arrive_in_parts(spark, scratch):
    t = dt.datetime(2026, 12, 1)
    for night, ids in (("a", [1, 2]), ("b", [2, 3])):
        rows = [(i, 1, "db", "D", t, t, 10, None, False, "disk") for i in ids]
        spark.createDataFrame(rows, schemas.BACKUPS).write.parquet(f"{scratch}/{night}/backups.parquet")
        out = jobs.ingest_backups(spark, f"{scratch}/{night}", f"{scratch}/store")
    assert sorted(r.backup_id for r in out.collect()) == [1, 2, 3]


def test_loading_the_same_feeds_again_stores_nothing(spark, data_root, scratch):
    path = os.path.join(data_root, "sf0.001")
    first = nightly.nightly_fleet_load(spark, path, scratch).agg(F.sum("stored"), F.sum("rows_read")).first()
    again = nightly.nightly_fleet_load(spark, path, scratch)
    assert first[0] > 0 and again.filter("stored <> 0 or set_aside <> 0 or repeats <> rows_read").count() == 0
    assert again.agg(F.sum("rows_read")).first()[0] == first[1]


def test_consolidating_twice_merges_nothing_more(spark, data_root, scratch):
    once = jobs.consolidate_registry(spark, os.path.join(data_root, "odd"), f"{scratch}/once")
    twice = jobs.consolidate_registry(spark, f"{scratch}/once", f"{scratch}/twice")
    assert once.agg(F.max("merged_servers")).first()[0] > 1
    assert compare.diff(twice, once.withColumn("merged_servers", F.lit(1)).toPandas()) == []


def test_attribute_history_does_not_depend_on_the_order_of_runs(spark, scratch):
    # Made-up weekly states of three databases; C was dropped for a while.
    states = {"A": "OOOROO", "B": "ORRRRO", "C": "OO--OR"}
    day = dt.datetime(2026, 12, 1)
    rows = [(day + dt.timedelta(weeks=i), 1, name, 10, s, "FULL", 150)
            for name, runs in states.items() for i, s in enumerate(runs) if s != "-"]
    want = inv.database_attribute_history(spark.createDataFrame(rows, schemas.DATABASE_SNAPSHOTS)).toPandas()
    for week in (3, 0, 5, 3, 1, 4, 2, 0):
        run = [r for r in rows if r[0] == day + dt.timedelta(weeks=week)]
        out = jobs.merge_attribute_history(spark, scratch, spark.createDataFrame(run, schemas.DATABASE_SNAPSHOTS))
    assert compare.diff(out, want) == []


def test_merged_partitions_leave_no_staged_copies(spark, data_root, scratch):
    jobs.ingest_backups(spark, os.path.join(data_root, "sf0.001"), scratch)
    assert os.listdir(os.path.join(scratch, "_staging")) == []


def test_an_event_id_is_stored_once_whatever_its_date(spark, scratch):
    t = dt.datetime(2026, 12, 1)
    good, bad = '<event name="rpc_done" timestamp="t"></event>', "<event"
    batches = [[(1, t, good), (2, t, bad)], [(1, t + dt.timedelta(days=3), good), (2, t + dt.timedelta(days=3), good), (3, t, good)]]
    for batch in batches:
        events.ingest_event_batch(spark, spark.createDataFrame(
            [(i, 1, "s", at, at, payload) for i, at, payload in batch], schemas.XEVENTS), scratch)
    stored = spark.read.parquet(f"{scratch}/xevents").orderBy("event_id").collect()
    assert [(r.event_id, r.ts) for r in stored] == [(1, t), (3, t)]
    assert [(r.event_id, r.payload) for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == [(2, bad)]
