"""Writing tables: versioned folders, partitioned appends and existence checks.

Jobs never overwrite a folder they are reading.  A table that is replaced
as a whole is written as a new version folder (``v-00001``, ``v-00002``, ...)
and readers take the newest complete version, marked by Spark's
``_SUCCESS`` file.  Partitioned history tables take appends or replace whole
partitions.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        _ = spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def list_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Committed version numbers of a versioned table, ascending."""
    fs, p, jvm = _jvm_fs(spark, table_dir)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v-") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def latest_version_path(spark: SparkSession, table_dir: str) -> str | None:
    versions = list_versions(spark, table_dir)
    return f"{table_dir.rstrip('/')}/v-{versions[-1]:05d}" if versions else None


def _by_partition(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Group rows by their output partition before a partitioned write.

    Without it every task writes a file into every partition it touches
    (tasks x partitions small files).  The rebalance hint lets adaptive
    execution put each partition's rows into few tasks, split a partition
    that holds a large share of the rows, and merge small ones.
    """
    return df.hint("rebalance", *partition_by)


def write_new_version(spark: SparkSession, df: DataFrame, table_dir: str,
                      partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of a versioned table; returns its path.

    The version being read stays untouched, so a failed write leaves the
    previous version current and a rerun simply writes again.
    """
    versions = list_versions(spark, table_dir)
    nxt = (versions[-1] + 1) if versions else 1
    path = f"{table_dir.rstrip('/')}/v-{nxt:05d}"
    writer = (_by_partition(df, partition_by) if partition_by else df).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` into a partitioned table, replacing only the partitions it holds.

    Relies on dynamic partition overwrite, so partitions that receive no rows
    are left alone and a rerun of the same input leaves the same table.
    """
    (_by_partition(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def append_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    _by_partition(df, partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)


@contextmanager
def staged(df: DataFrame, store: str) -> Iterator[DataFrame]:
    """``df`` read back from a new folder under ``store``, which is removed at the end of the block.

    Later writes cannot change it, and it is worked out once however often it is used.
    """
    spark, path = df.sparkSession, f"{store}/_staging/{new_token()}"
    df.write.mode("errorifexists").parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        fs, p, _ = _jvm_fs(spark, path)
        fs.delete(p, True)


def count_rows(df: DataFrame) -> int:
    return df.agg(F.count(F.lit(1))).first()[0]


def new_token() -> str:
    return uuid.uuid4().hex[:12]


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _jvm_fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
