"""One read on every link of a fleet as a single partitioned read.

The links are dealt out to the tasks, so executors read the servers in parallel,
a lost task reads only its own links again, and neither the plan nor the
driver's memory grows with the fleet.  A link that fails contributes a status
row instead of failing the read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Runs on an executor: takes a link and returns its rows as mappings from column name to value,
# or as Arrow batches, which cost far less per row.
LinkRead = Callable[[Mapping], Iterable[Mapping] | Iterable[pa.RecordBatch]]
ORIGIN = T.StructType([T.StructField("server_id", T.LongType()), T.StructField("link_name", T.StringType()),
                       T.StructField("collected_at", T.TimestampNTZType())])
# Set on the one status row of each link, NULL on the rows that were read.
STATUS = T.StructType([T.StructField("ok", T.BooleanType()), T.StructField("row_count", T.LongType()),
                       T.StructField("error", T.StringType())])
BATCH_ROWS = 10_000
# Starting a task costs more than a small read.  Use 1 where reads are long.
LINKS_PER_TASK = 8
# A large fleet has more links in a task instead of ever more tasks.
TASKS_PER_CORE = 32


def _parts(rows: Iterable, columns: list[pa.Field]) -> Iterator[tuple[int, dict[str, pa.Array]]]:
    """What a read returns, part by part: the number of rows and their columns by name."""
    rows = iter(rows)
    for first in rows:
        if isinstance(first, pa.RecordBatch):
            yield len(first), {f.name: first[f.name].cast(f.type) for f in columns if f.name in first.schema.names}
        else:
            part = [first, *islice(rows, BATCH_ROWS - 1)]
            yield len(part), {f.name: pa.array([r.get(f.name) for r in part], f.type) for f in columns}


def _read_link(link: Mapping, fetch: LinkRead, columns: T.StructType, types: pa.Schema,
               collected_at: dt.datetime) -> Iterator[pa.RecordBatch]:
    """The rows of one link, then its status row."""
    count, error = 0, None

    def batch(n: int, own: Mapping[str, pa.Array], **status) -> pa.RecordBatch:
        same = {"server_id": link["server_id"], "link_name": link["link_name"], "collected_at": collected_at, **status}
        return pa.RecordBatch.from_arrays(
            [own[f.name] if f.name in own else pa.repeat(pa.scalar(same.get(f.name), f.type), n) for f in types], schema=types)
    try:
        for n, own in _parts(fetch(link), [f for f in types if f.name in columns.names]):
            yield batch(n, own)
            count += n
    except Exception as exc:
        # Only the kind of error: messages of a database can hold the login.
        error = type(exc).__name__
    yield batch(1, {}, ok=error is None, row_count=count if error is None else None, error=error)


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``BATCH_ROWS``, as each batch has a cost of its own."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= BATCH_ROWS:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, n = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def read_links(links: DataFrame, n_links: int, fetch: LinkRead, columns: T.StructType, collected_at: dt.datetime,
               links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Rows of every link, tagged with their origin, and one status row per link.

    ``links`` holds ``server_id``, ``link_name`` and whatever ``fetch`` needs;
    ``n_links``, their number, only decides on the number of tasks.  A column
    that a server lacks is NULL; others than ``columns`` are left out.  A value
    of a wrong type fails its link.  Rows read before a link failed are in the
    result as well.
    """
    columns = T.StructType([f for f in columns if f.name not in ORIGIN.names])
    schema = T.StructType([*columns, *ORIGIN, *STATUS])
    types = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _joined(part for batch in batches for link in batch.to_pylist()
                       for part in _read_link(link, fetch, columns, types, collected_at))
    most = TASKS_PER_CORE * links.sparkSession.sparkContext.defaultParallelism
    tasks = min(-(-n_links // links_per_task), most)
    return links.repartition(max(tasks, 1), "link_name").mapInArrow(read, schema)


def query_reader(connect: Callable[[Mapping], object], query: str) -> LinkRead:
    """A read that runs ``query`` on each server.

    ``connect`` opens a Python database connection (DB-API) to the server
    behind a link.  It runs on the executors and looks up the login there, so
    no password is part of a plan or a row.
    """
    def read(link: Mapping) -> Iterator[dict]:
        connection = connect(link)
        try:
            cursor = connection.cursor()
            cursor.execute(query)
            names = [c[0].lower() for c in cursor.description]
            while rows := cursor.fetchmany(BATCH_ROWS):
                for row in rows:
                    yield dict(zip(names, row))
        finally:
            connection.close()
    return read
