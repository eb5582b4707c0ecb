"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def event_time(c) -> Column:
    """Event time as a zoned timestamp, which watermarks require (the session zone is UTC)."""
    return (F.col(c) if isinstance(c, str) else c).cast("timestamp")


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def append_parquet(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None):
    """Start an append-mode Parquet sink that processes what is available, then stops."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path)
              .trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start()
