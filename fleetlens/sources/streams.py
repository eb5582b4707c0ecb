"""Streaming reads of fleet tables.

A table arrives as Parquet files.  When ``<data_dir>/<name>.parquet`` is a
folder, every file landing in it is a new part of the stream; when it is a
single file, the stream reads that file from its folder.  Files are taken
oldest first, up to about ``max_bytes`` per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens import schemas
from fleetlens.sinks import is_dir
from fleetlens.sources.tables import table_path

MAX_BATCH_BYTES = 16 << 30


def stream_table(spark: SparkSession, data_dir: str, name: str, max_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
    path = table_path(data_dir, name)
    reader = (spark.readStream.schema(schemas.TABLES[name]).option("maxBytesPerTrigger", max_bytes)
              .option("latestFirst", "false"))
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
