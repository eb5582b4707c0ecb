"""Stored tables: one Parquet dataset per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlens import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> None:
    """Fail when a declared column is missing or has a different type."""
    stored = {f.name.lower(): f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        dtype = stored.get(field.name.lower())
        if dtype is None:
            problems.append(f"missing column {field.name}")
        elif dtype != field.dataType:
            problems.append(f"column {field.name} is {dtype.simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, data_dir: str, name: str, validate: bool = True) -> DataFrame:
    """Read one stored table, checking it against its declared schema.

    Only the declared columns are returned, in declared order; the select is a
    projection, so Parquet still reads just the columns a query uses.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    declared = schemas.TABLES.get(name)
    if declared is None or not validate:
        return df
    check_schema(df, declared, name)
    return df.select(*[f.name for f in declared.fields])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def scan_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Full scan of a registry table with an optional column list.

    Rows come back exactly as stored (repeats, blanks and NULLs included) and
    in no defined order.  An unknown table or column raises an error rather
    than returning an empty result.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is None:
        return df
    known = {c.lower() for c in df.columns}
    unknown = [c for c in columns if c.lower() not in known]
    if unknown:
        raise ValueError(f"table {name} has no column(s) {', '.join(unknown)}")
    return df.select(*columns)
