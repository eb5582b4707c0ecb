"""Retention: what is kept, what is archived, and running it again."""

import os

import compare
from fleetlens.plans import retention
from fleetlens.plans.reference import reference_sql


def test_kept_rows_lose_nothing_more_and_a_repeated_run_archives_nothing_twice(spark, data_root, scratch):
    path, archive = os.path.join(data_root, "sf0.001"), f"{scratch}/archive"
    first = retention.apply_retention(spark, path, f"{scratch}/first", archive)
    assert compare.diff(first, compare.duck(reference_sql("apply_retention"), path)) == []
    archived = spark.read.parquet(f"{archive}/backups").count()
    assert archived == first.filter("feed = 'backups'").groupBy().sum("archived").first()[0] > 0
    retention.apply_retention(spark, path, f"{scratch}/again", archive)
    assert spark.read.parquet(f"{archive}/backups").count() == archived
    kept = retention.apply_retention(spark, f"{scratch}/first", f"{scratch}/kept", archive)
    assert kept.filter("archived > 0 or repeats > 0").count() == 0
