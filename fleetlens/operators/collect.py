"""Collecting one remote read from every planned link."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens import sinks
from fleetlens.sources.fleet import ORIGIN, STATUS, LinkRead, read_links


def collect_fleet(spark: SparkSession, links: DataFrame, read: LinkRead, staging_dir: str, collected_at: dt.datetime,
                  schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Run one read on every link; returns ``(rows, status)``.

    ``links`` holds ``server_id, link_name`` and whatever ``read`` needs of a
    link; ``sources.fleet.query_reader`` makes a ``read`` for databases.  Rows
    have the columns of ``schema`` and ``server_id, link_name, collected_at``.
    The status has one row per link: ``server_id, link_name, ok, row_count,
    error``.  A failed link has no rows and does not stop the others.

    All links are read by one Spark job, whose result is stored as a new
    version under ``staging_dir``.  Called again with the same folder, after a
    stop or to retry, it reads only links that no stored version has whole.
    """
    columns = T.StructType([f for f in schema.fields if f.name not in ORIGIN.names])
    every = T.StructType([*columns, *ORIGIN, *STATUS])

    def attempts() -> DataFrame:
        """What is stored so far, with the version it is from."""
        versions = sinks.list_versions(spark, staging_dir)
        out = spark.createDataFrame([], T.StructType([*every, T.StructField("version", T.IntegerType())]))
        if versions:
            stored = spark.read.schema(every).parquet(*[f"{staging_dir.rstrip('/')}/v-{v:05d}" for v in versions])
            file = F.regexp_extract(F.col("_metadata.file_path"), r"/v-(\d+)/[^/]*$", 1)
            out = stored.withColumn("version", file.cast("int"))
        return out
    done = attempts().filter("ok").select("link_name")
    missing = links.join(done, "link_name", "left_anti").persist()
    if n := sinks.count_rows(missing):
        found = read_links(missing, n, read, columns, collected_at)
        # A file per task would be many small ones.
        sinks.write_new_version(spark, found.hint("rebalance"), staging_dir)
    missing.unpersist()
    stored = attempts()
    last = stored.filter("ok is not null").groupBy("link_name").agg(
        F.max_by(F.struct("server_id", *STATUS.names, "version"), "version").alias("_s"))
    status = last.select("_s.server_id", "link_name", *[f"_s.{c}" for c in STATUS.names]).join(
        links.select("link_name"), "link_name", "left_semi").select("server_id", "link_name", *STATUS.names)
    whole = last.filter("_s.ok").select("link_name", "_s.version")
    rows = stored.filter("ok is null").join(whole, ["link_name", "version"], "left_semi").select(*columns.names, *ORIGIN.names)
    return rows, status
