"""Database inventory: weekly snapshots of every server's databases.

Each inventory run writes one row per database of a server.  A server's
current databases are its rows at its greatest ``snapshot_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.common import days_since, ols_slope, small_distinct_count, ts_lit

ORIGIN = "2026-10-01 00:00:00"
SYSTEM_DATABASES = ["master", "model", "msdb", "tempdb"]


def latest_run(snapshots: DataFrame) -> DataFrame:
    """Each server's rows at its greatest ``snapshot_at``."""
    last = snapshots.groupBy("server_id").agg(F.max("snapshot_at").alias("snapshot_at"))
    return snapshots.join(last, ["server_id", "snapshot_at"], "left_semi")


def inventory_databases(snapshots: DataFrame) -> DataFrame:
    """Distinct ``server_id, database_name`` of each server's latest run."""
    return latest_run(snapshots).select("server_id", "database_name").distinct()


def inventory_summary(described_servers: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Servers, databases and size by environment and purpose with subtotals.

    Databases are pre-aggregated per server before the join, then ``rollup``
    produces the per-environment subtotals and the grand total.  ``level`` is
    ``grouping_id`` (0, 1 and 3), which tells a subtotal from an orphan's
    NULL name.  Servers without databases count.
    """
    per_server = (latest_run(snapshots).dropDuplicates(["server_id", "database_name", "snapshot_at"])
                  .groupBy("server_id")
                  .agg(small_distinct_count("database_name").alias("_dbs"),
                       F.sum("size_mb").alias("_mb")))
    s = described_servers.select("server_id", "environment_name", "purpose_name").join(
        per_server, "server_id", "left")
    out = (s.rollup("environment_name", "purpose_name")
           .agg(F.grouping_id().cast("int").alias("level"),
                F.count(F.lit(1)).alias("server_count"),
                F.coalesce(F.sum("_dbs"), F.lit(0)).cast("long").alias("database_count"),
                F.coalesce(F.sum("_mb"), F.lit(0)).cast("long").alias("size_mb")))
    return out.select("environment_name", "purpose_name", "level", "server_count",
                      "database_count", "size_mb")


def inventory_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Databases added, removed or resized between two inventory runs."""
    b = before.select("server_id", "database_name", F.col("size_mb").alias("before_mb")).distinct()
    a = after.select("server_id", "database_name", F.col("size_mb").alias("after_mb")).distinct()
    b = b.withColumn("_b", F.lit(True))
    a = a.withColumn("_a", F.lit(True))
    j = b.join(a, ["server_id", "database_name"], "full_outer")
    change = (F.when(F.col("_b").isNull(), F.lit("added"))
              .when(F.col("_a").isNull(), F.lit("removed"))
              .when(~F.col("before_mb").eqNullSafe(F.col("after_mb")), F.lit("resized")))
    return (j.withColumn("change", change).filter(F.col("change").isNotNull())
            .select("server_id", "database_name", "change", "before_mb", "after_mb"))


def database_state_alerts(snapshots: DataFrame) -> DataFrame:
    """Databases whose latest state is not ONLINE, with the start of that state.

    ``since`` is the first row of the current run of equal states; found as
    the latest row with a different state, then the earliest row after it.
    """
    s = snapshots.dropDuplicates()
    latest = latest_run(s).filter(F.col("state") != "ONLINE").select(
        "server_id", "database_name", F.col("state").alias("_cur"), F.col("snapshot_at").alias("_last"))
    keys = ["server_id", "database_name"]
    hist = s.select(*keys, "snapshot_at", "state").join(latest, keys)
    breaks = (hist.filter(~F.col("state").eqNullSafe(F.col("_cur")) & (F.col("snapshot_at") < F.col("_last")))
              .groupBy(*keys).agg(F.max("snapshot_at").alias("_break")))
    run = (hist.join(breaks, keys, "left")
           .filter(F.col("_break").isNull() | (F.col("snapshot_at") > F.col("_break")))
           .groupBy(*keys, "_cur")
           .agg(F.min("snapshot_at").alias("since"), F.count(F.lit(1)).alias("runs_in_state")))
    return run.select(*keys, F.col("_cur").alias("state"), "since", "runs_in_state")


def database_attribute_history(snapshots: DataFrame) -> DataFrame:
    """Slowly changing history of state, recovery model and compatibility level.

    One row per maximal run of equal attributes, with ``valid_from`` and
    ``valid_to`` (the next period's start, NULL for the current period).
    """
    keys = ["server_id", "database_name"]
    attrs = ["state", "recovery_model", "compat_level"]
    s = snapshots.dropDuplicates().select(*keys, "snapshot_at", *attrs)
    w = Window.partitionBy(*keys).orderBy("snapshot_at")
    prev = F.struct(*[F.lag(a).over(w) for a in attrs])
    cur = F.struct(*[F.col(a) for a in attrs])
    starts = (s.withColumn("_first", F.row_number().over(w) == 1)
              .withColumn("_changed", ~prev.eqNullSafe(cur))
              .filter(F.col("_first") | F.col("_changed")))
    w2 = Window.partitionBy(*keys).orderBy("snapshot_at")
    return starts.select(
        *keys, F.col("snapshot_at").alias("valid_from"),
        F.lead("snapshot_at").over(w2).alias("valid_to"), *attrs,
    ).withColumn("is_current", F.col("valid_to").isNull())


def merge_attribute_history(history: DataFrame | None, run: DataFrame) -> DataFrame:
    """Attribute history with the snapshots of one more run, which may be older than others.

    ``seen_at`` lists when each period's state was seen.  Only periods that the
    run falls into are taken apart; then neighbours of equal state are joined.
    """
    keys = ["server_id", "database_name"]
    attrs = ["state", "recovery_model", "compat_level"]
    parts = run.select(*keys, F.array("snapshot_at").alias("seen_at"), *attrs).dropDuplicates()
    if history is not None:
        span = run.groupBy(*keys).agg(F.min("snapshot_at").alias("_first"), F.max("snapshot_at").alias("_last"))
        cut = (F.array_max("seen_at") >= F.col("_first")) & (F.array_min("seen_at") <= F.col("_last"))
        parts = parts.unionByName(history.join(span, keys, "left").select(*keys, F.explode(
            F.when(cut, F.transform("seen_at", lambda t: F.array(t))).otherwise(F.array("seen_at"))).alias("seen_at"), *attrs))
    w = Window.partitionBy(*keys).orderBy("seen_at")
    state = F.struct(*attrs)
    periods = (parts.withColumn("_new", ~state.eqNullSafe(F.lag(state).over(w)))
               .withColumn("_period", F.count_if("_new").over(w)).groupBy(*keys, "_period", *attrs)
               .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen_at")))).alias("seen_at"))
               .withColumn("valid_from", F.get("seen_at", F.lit(0))))
    after = F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("valid_from"))
    return periods.select(*keys, "valid_from", after.alias("valid_to"), *attrs, after.isNull().alias("is_current"), "seen_at")


def database_growth(snapshots: DataFrame, origin: str = ORIGIN) -> DataFrame:
    """Least-squares growth rate in MB per day of each database."""
    s = snapshots.dropDuplicates().filter(F.col("size_mb").isNotNull()).withColumn(
        "_x", days_since("snapshot_at", origin)).withColumn("_y", F.col("size_mb").cast("double"))
    g = s.groupBy("server_id", "database_name").agg(
        F.count(F.lit(1)).alias("points"),
        F.min_by("size_mb", "snapshot_at").alias("first_mb"),
        F.max_by("size_mb", "snapshot_at").alias("last_mb"),
        ols_slope("_x", "_y").alias("growth_mb_per_day"))
    return g.withColumn("growth_mb_per_day",
                        F.when(F.col("points") >= 2, F.col("growth_mb_per_day")))


def capacity_forecast(snapshots: DataFrame, horizon_days: float = 90.0, origin: str = ORIGIN) -> DataFrame:
    """Straight-line forecast of each server's total size ``horizon_days`` ahead."""
    totals = (snapshots.dropDuplicates().groupBy("server_id", "snapshot_at")
              .agg(F.coalesce(F.sum("size_mb"), F.lit(0)).cast("long").alias("total_mb"))
              .withColumn("_x", days_since("snapshot_at", origin))
              .withColumn("_y", F.col("total_mb").cast("double")))
    g = totals.groupBy("server_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max_by("total_mb", "snapshot_at").alias("last_total_mb"),
        F.max("_x").alias("_last_x"), F.avg("_x").alias("_mx"), F.avg("_y").alias("_my"),
        ols_slope("_x", "_y").alias("_slope"))
    slope = F.when(F.col("runs") >= 2, F.col("_slope"))
    forecast = F.col("_my") + slope * (F.col("_last_x") + F.lit(horizon_days) - F.col("_mx"))
    return g.select("server_id", "runs", "last_total_mb", slope.alias("slope_mb_per_day"),
                    forecast.alias("forecast_mb"))


def missed_inventory_runs(active_servers: DataFrame, snapshots: DataFrame, first_week: str = ORIGIN,
                          weeks: int = 13) -> DataFrame:
    """Weekly runs an active server missed, with the length of the missed streak.

    Weeks are half-open seven-day windows from ``first_week``.  The week grid
    is generated per server with ``sequence`` (``weeks`` rows per server), and
    the weeks with snapshots are removed with an anti join.
    """
    start = ts_lit(first_week)
    week_idx = F.floor(days_since("snapshot_at", first_week) / F.lit(7.0)).cast("int")
    seen = (snapshots.select("server_id", week_idx.alias("_w"))
            .filter((F.col("_w") >= 0) & (F.col("_w") < weeks)).distinct())
    grid = active_servers.select("server_id").distinct().select(
        "server_id", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("_w"))
    missed = grid.join(seen, ["server_id", "_w"], "left_anti")
    w = Window.partitionBy("server_id").orderBy("_w")
    # Consecutive missed weeks share (week index - position).
    streak = missed.withColumn("_grp", F.col("_w") - F.row_number().over(w))
    w2 = Window.partitionBy("server_id", "_grp").orderBy("_w")
    return streak.select(
        "server_id",
        F.timestamp_add("DAY", F.col("_w") * 7, start).alias("week_start"),
        F.row_number().over(w2).cast("int").alias("missed_in_row"))
