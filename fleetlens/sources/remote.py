"""Parallel reads from remote databases through JDBC.

A link names a remote server (and, on cloud databases, one database).  The
caller supplies the JDBC URL for a link and a credentials lookup; user and
password go only into the reader's options, never into a column, a URL or an
error message.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Partitioning:
    """Split a remote read into ``num_partitions`` ranges of a numeric column."""
    column: str
    lower: int
    upper: int
    num_partitions: int


class RemoteReadError(RuntimeError):
    """A remote read failed; the message names the link but no secret."""


def scan_remote(spark: SparkSession, link: Mapping, table_or_query: str,
                credentials: Callable[[str], tuple[str, str]], url_for: Callable[[Mapping], str],
                partitioning: Partitioning | None = None, query_timeout_s: int = 0,
                collation_compatible: bool = False, extra: Mapping[str, str] | None = None) -> DataFrame:
    """Read a remote table, or a query wrapped as a subquery, in parallel.

    ``link`` carries at least ``link_name``; ``url_for(link)`` builds its
    JDBC URL and ``credentials(link_name)`` returns ``(user, password)``.  A
    query (text containing white space) is wrapped as ``(query) q`` so that
    it can be partitioned.  Filters are pushed to the remote side only when
    the link compares strings the way Spark does (``collation_compatible``);
    otherwise Spark applies them after the read.
    """
    user, password = credentials(link["link_name"])
    source = table_or_query.strip()
    dbtable = f"({source}) q" if any(ch.isspace() for ch in source) else source
    reader = (spark.read.format("jdbc")
              .option("url", url_for(link)).option("dbtable", dbtable)
              .option("user", user).option("password", password)
              .option("queryTimeout", str(query_timeout_s))
              .option("pushDownPredicate", "true" if collation_compatible else "false"))
    if partitioning is not None:
        reader = (reader.option("partitionColumn", partitioning.column)
                  .option("lowerBound", str(partitioning.lower)).option("upperBound", str(partitioning.upper))
                  .option("numPartitions", str(partitioning.num_partitions)))
    for key, value in (extra or {}).items():
        reader = reader.option(key, value)
    try:
        return reader.load()
    except Exception as exc:
        raise RemoteReadError(f"link {link['link_name']}: remote read failed "
                              f"({type(exc).__name__})") from None

