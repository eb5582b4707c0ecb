"""Replacing names so that tables can be shared without telling whose they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.common import name_key


def is_filled(c) -> Column:
    """Neither NULL nor blank."""
    return F.coalesce(name_key(c) != "", F.lit(False))


def masked_name(c, secret: str) -> Column:
    """Keyed digest of a name; NULL and blank texts stay.

    Names that are equal but for case and outer spaces get the same digest.
    Without the secret nobody can find a name by trying candidates.
    """
    inner = F.sha2(F.concat(F.lit(secret), F.lit(":"), name_key(c)), 256)
    digest = F.sha2(F.concat(F.lit(secret), F.lit("/"), inner), 256)
    return F.when(is_filled(c), F.concat(F.lit("n_"), F.substring(digest, 1, 40))).otherwise(F.col(c))


def mask_columns(df: DataFrame, columns: list[str], secret: str) -> DataFrame:
    return df.withColumns({c: masked_name(c, secret) for c in columns})


def filled_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row (column_name, value, rows) for each filled value of the given columns."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    return (df.select(F.explode(pairs).alias("_v")).select("_v.*").filter(is_filled("value"))
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
