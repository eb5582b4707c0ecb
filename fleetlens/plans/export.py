"""A copy of the registry and monitoring history for outsiders, with all names replaced."""

from __future__ import annotations

import secrets
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import sinks
from fleetlens.functions.common import name_key
from fleetlens.functions.events import statement_shape
from fleetlens.operators import masking as mk
from fleetlens.operators.events import STATEMENT_EVENTS, parse_events
from fleetlens.session import new_run_dir
from fleetlens.sources.tables import read_table

MASKED_COLUMNS = {
    "servers": ["server_name", "remote_user"],
    "links": ["link_name", "data_source", "catalog", "remote_user"],
    "database_snapshots": ["database_name"],
    "backups": ["database_name"],
    "xevents": ["database_name"],
    "repl_commands": ["job_name"],
}


class NameLeaked(RuntimeError):
    """A masked column still holds an original name."""


def event_shapes(xevents: DataFrame) -> DataFrame:
    """Every delivery with its event name, database and statement shape in place of the payload."""
    parsed = parse_events(xevents, {"database_name": "string"}, dedupe=False)
    shape = F.when(F.col("event_name").isin(STATEMENT_EVENTS), statement_shape("statement_text"))
    return parsed.withColumn("shape", shape).drop("statement_text", "is_malformed")


def masked_export(spark: SparkSession, data_dir: str, store: str | None = None, secret: str | None = None) -> DataFrame:
    """Write six masked tables and report how many names each masked column holds.

    ``<store>/export`` gets the tables, to be handed out; ``<store>/names`` the map
    from names to replacements, to be kept.  With the same ``secret`` a later
    export uses the same replacements; without one, a random secret is used and
    forgotten.  The secret is part of the query plan, so keep plans and event logs
    as closely as the map.  Fails if an original name is left in a masked column.
    """
    store, secret = store.rstrip("/") if store else new_run_dir(spark, "masked_export"), secret or secrets.token_hex(32)
    originals, exported = [], []
    with ExitStack() as stack:
        for table, columns in MASKED_COLUMNS.items():
            rows = read_table(spark, data_dir, table)
            if table == "xevents":  # parsed once for the export and the map
                rows = stack.enter_context(sinks.staged(event_shapes(rows), store))
            path = f"{store}/export/{table}.parquet"
            mk.mask_columns(rows, columns, secret).write.parquet(path)
            originals.append(mk.filled_values(rows, columns))
            exported.append(mk.filled_values(spark.read.parquet(path), columns).withColumn("table_name", F.lit(table)))
        names = reduce(DataFrame.unionByName, originals).select(name_key("value").alias("name")).distinct()
        names.withColumn("replacement", mk.masked_name("name", secret)).write.parquet(f"{store}/names")
    names = spark.read.parquet(f"{store}/names").select("name")
    with sinks.staged(reduce(DataFrame.unionByName, exported), store) as values:
        left = values.join(names, name_key("value") == F.col("name"), "left_semi").select("table_name", "column_name").limit(1).collect()
        if left:
            raise NameLeaked(f"{left[0].table_name}.{left[0].column_name} still holds an original name")
        every = spark.createDataFrame([(t, c) for t, cs in MASKED_COLUMNS.items() for c in cs], "table_name string, column_name string")
        (every.join(values, ["table_name", "column_name"], "left").groupBy("table_name", "column_name")
         .agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("filled"), F.count_distinct("value").alias("names"))
         .write.parquet(f"{store}/report"))
    return spark.read.parquet(f"{store}/report")
