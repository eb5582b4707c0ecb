"""Blocked sessions over time: who waits for whom, down to the session at the root."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import shared_dir


def wait_causes(reports: DataFrame) -> DataFrame:
    """For every report the report that explains it: (event_id, cause); NULL if its blocker was not blocked.

    The cause is on the same server, says that the blocker itself was blocked,
    and covers some of the same time; of several the latest, then the one with
    the smallest id.  Reports meet per server, session and hour, so a long wait
    is listed once an hour.
    """
    r = reports.select("event_id", "server_id", "blocked_spid", "blocking_spid", "ts",
                       F.timestamp_add("MICROSECOND", -F.col("duration_us"), F.col("ts")).alias("since"))
    hour = F.explode(F.sequence(F.date_trunc("HOUR", "since"), F.date_trunc("HOUR", "ts"), F.expr("interval 1 hour")))
    waits = r.select("event_id", "server_id", F.col("blocking_spid").alias("spid"), "since", "ts", hour.alias("hour"))
    blocked = r.select("server_id", F.col("blocked_spid").alias("spid"), hour.alias("hour"),
                       F.struct("ts", (-F.col("event_id")).alias("id")).alias("_c"), F.col("since").alias("_since"))
    causes = (waits.join(blocked, ["server_id", "spid", "hour"])
              .filter((F.col("_since") <= F.col("ts")) & (F.col("_c.ts") >= F.col("since")))
              .groupBy("event_id").agg((-F.max("_c")["id"]).alias("cause")))
    return r.select("event_id").join(causes, "event_id", "left")


def _cycle_roots(causes: DataFrame) -> DataFrame:
    """The smallest report of every cycle: (event_id).

    Steps double each round.  Reports whose way ends drop out; once the steps
    cover all that are left, every way has reached its cycle.
    """
    ways = causes.filter("cause is not null").select("event_id", "cause", F.col("event_id").alias("least")).checkpoint()
    steps, left = 1, ways.count()
    while left and steps < left:
        on = ways.select(F.col("event_id").alias("cause"), F.col("cause").alias("_to"), F.col("least").alias("_least"))
        ways = ways.join(on, "cause").select("event_id", F.col("_to").alias("cause"), F.least("least", "_least").alias("least")).checkpoint()
        steps, left = 2 * steps, ways.count()
    on_cycle = ways.select(F.col("cause").alias("event_id")).distinct()
    return ways.join(on_cycle, "event_id", "left_semi").select(F.col("least").alias("event_id")).distinct()


def blocking_roots(parsed: DataFrame) -> DataFrame:
    """The root of every blocked-process report's wait, across successive reports.

    Causes are followed by pointer jumping, so a chain of n reports takes about
    log2(n) rounds.  A way that runs into a cycle ends at the cycle's smallest
    report.  Returns event_id, server_id, ts, root_event_id, root_spid (the
    session that the root waits for), depth (causes followed) and in_cycle.
    """
    shared_dir(parsed.sparkSession)
    reports = (parsed.filter(~F.col("is_malformed") & (F.col("event_name") == "blocked_report") & (F.col("duration_us") >= 0)
                             & F.col("blocked_spid").isNotNull() & F.col("blocking_spid").isNotNull())
               .select("event_id", "server_id", "ts", "duration_us", "blocked_spid", "blocking_spid").checkpoint())
    causes = wait_causes(reports).checkpoint()
    cycles = _cycle_roots(causes).withColumn("in_cycle", F.lit(True)).checkpoint()
    # Without the causes of cycle roots every way ends.
    ways = (causes.join(cycles, "event_id", "left")
            .select("event_id", F.when(F.col("in_cycle").isNull(), F.col("cause")).alias("cause"))
            .select("event_id", F.coalesce("cause", "event_id").alias("root"), F.col("cause").isNotNull().cast("int").alias("depth"))
            .checkpoint())
    while True:
        on = ways.filter("depth > 0").select(F.col("event_id").alias("root"), F.col("root").alias("_to"), F.col("depth").alias("_more"))
        jumped = ways.join(on, "root", "left").checkpoint()
        if jumped.filter("_to is not null").isEmpty():
            break
        ways = jumped.select("event_id", F.coalesce("_to", "root").alias("root"), (F.col("depth") + F.coalesce("_more", F.lit(0))).alias("depth"))
    roots = reports.select(F.col("event_id").alias("root"), F.col("blocking_spid").alias("root_spid"))
    return (reports.join(ways, "event_id").join(roots, "root")
            .join(cycles.withColumnRenamed("event_id", "root"), "root", "left")
            .select("event_id", "server_id", "ts", F.col("root").alias("root_event_id"), "root_spid", "depth",
                    F.coalesce("in_cycle", F.lit(False)).alias("in_cycle")))
