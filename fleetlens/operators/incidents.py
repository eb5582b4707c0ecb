"""What monitoring saw on a server before an incident was opened."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.common import small_distinct_count, ts_lit

SEEN_EVENTS = {"errors": "error_raised", "blocked": "blocked_report", "deadlocks": "deadlock_report"}


def _observations(load: DataFrame, parsed: DataFrame, backups: DataFrame) -> DataFrame:
    """Load hours, notable events and backups as rows of one kind: server, from, to and a value.

    An event lasts one microsecond, so that one at the very start of a window
    is inside it.
    """
    hours = load.select("server_id", F.col("hour_start").alias("from"),
                        F.timestamp_add("HOUR", F.lit(1), F.col("hour_start")).alias("to"), "cpu_percent")
    events = (parsed.filter(~F.col("is_malformed") & F.col("event_name").isin(*SEEN_EVENTS.values()))
              .select("server_id", F.col("ts").alias("from"),
                      F.timestamp_add("MICROSECOND", F.lit(1), F.col("ts")).alias("to"), "event_name"))
    runs = (backups.filter("finished_at >= started_at")
            .select("server_id", F.col("started_at").alias("from"), F.col("finished_at").alias("to"), "backup_id"))
    return (hours.unionByName(events, allowMissingColumns=True).unionByName(runs, allowMissingColumns=True)
            .filter(F.col("from").isNotNull() & F.col("to").isNotNull()))


def incident_context(incidents: DataFrame, load: DataFrame, parsed: DataFrame, backups: DataFrame,
                     hours: int = 24) -> DataFrame:
    """CPU peak, notable events and running backups in the ``hours`` before each incident.

    One row per incident, also when nothing was seen.  Windows and
    observations meet per server and day, so a server with a large share of
    all events is spread over its days; a pair that shares several days counts
    on the first of them.
    """
    tickets = incidents.select("incident_id", "server_id", "opened_at", "category").dropDuplicates(["incident_id"])
    since = F.timestamp_add("HOUR", F.lit(-hours), F.col("opened_at"))
    windows = (tickets.select("incident_id", "server_id", "opened_at", since.alias("since"))
               .withColumn("day", F.explode(F.sequence(F.to_date("since"), F.to_date("opened_at")))))
    seen = (_observations(load, parsed, backups)
            .withColumn("day", F.explode(F.sequence(F.to_date("from"), F.to_date("to")))))
    inside = (windows.join(seen, ["server_id", "day"])
              .filter((F.col("from") < F.col("opened_at")) & (F.col("to") > F.col("since"))
                      & (F.col("day") == F.greatest(F.to_date("from"), F.to_date("since")))))
    found = inside.groupBy("incident_id").agg(
        F.max("cpu_percent").alias("cpu_max"),
        *[F.count_if(F.col("event_name") == event).alias(name) for name, event in SEEN_EVENTS.items()],
        small_distinct_count("backup_id").alias("backups_running"))
    counts = [*SEEN_EVENTS, "backups_running"]
    return (tickets.join(found, "incident_id", "left")
            .select(*tickets.columns, "cpu_max", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts]))


SIGNALS = ["error_raised", "blocked_report", "deadlock_report", "attention"]
BUSY_HOUR = "busy_hour"


def signals(parsed: DataFrame, load: DataFrame, busy_percent: int = 80) -> DataFrame:
    """Notable moments of every server: server_id, at, signal.  A busy hour counts at its end."""
    events = parsed.filter(~F.col("is_malformed") & F.col("event_name").isin(SIGNALS)).select(
        "server_id", F.col("ts").alias("at"), F.col("event_name").alias("signal"))
    busy = load.filter(F.col("cpu_percent") >= busy_percent).select(
        "server_id", F.timestamp_add("HOUR", F.lit(1), F.col("hour_start")).alias("at"), F.lit(BUSY_HOUR).alias("signal"))
    return events.unionByName(busy)


def incident_precursors(incidents: DataFrame, seen: DataFrame, opened_from, hours: int = 24, days_before: int = 7,
                        min_incidents: int = 5) -> DataFrame:
    """Sequences of one to three signals that come before incidents, and how much more often than usual.

    Every incident's last ``hours`` are compared with the same hours some days
    earlier.  A window has a sequence if its signals occur in that order, at
    rising times.  That needs no list of a window's signals: a pair a, b is
    there if some b is later than the first a, and a third signal follows if its
    last time is later than the first such b.  So each window is two rounds of
    minima and maxima, combined before they are shuffled.
    """
    kinds = [*SIGNALS, BUSY_HOUR]
    tickets = (incidents.filter(F.col("opened_at") >= ts_lit(opened_from)).select("incident_id", "server_id", "opened_at", "category")
               .dropDuplicates(["incident_id"]))
    ends = F.array(*[F.struct(F.lit(before).alias("before"), F.timestamp_add("DAY", F.lit(-d), F.col("opened_at")).alias("until"))
                     for before, d in ((True, 0), (False, days_before))])
    windows = (tickets.select("incident_id", "category", "server_id", F.explode(ends).alias("w")).select("*", "w.*").drop("w")
               .withColumn("since", F.timestamp_add("HOUR", F.lit(-hours), F.col("until")))
               .withColumn("day", F.explode(F.sequence(F.to_date("since"), F.to_date("until")))))
    window = ["incident_id", "category", "before"]
    inside = (windows.join(seen.withColumn("day", F.to_date("at")), ["server_id", "day"])
              .filter((F.col("at") >= F.col("since")) & (F.col("at") < F.col("until"))).select(*window, "at", "signal"))
    shape = {k: F.when(F.col("signal") == k, F.col("at")) for k in kinds}
    spans = inside.groupBy(*window).agg(*[f(t).alias(f"{name}_{k}") for k, t in shape.items()
                                          for name, f in (("first", F.min), ("last", F.max))])
    following = inside.join(spans, window).groupBy(*window).agg(
        *[F.first(f"{name}_{k}").alias(f"{name}_{k}") for k in kinds for name in ("first", "last")],
        *[F.min(F.when(t > F.col(f"first_{a}"), t)).alias(f"{a}_{b}") for a in kinds for b, t in shape.items()])
    found = [F.when(F.col(f"first_{a}").isNotNull(), F.lit(a)) for a in kinds]
    found += [F.when(F.col(f"{a}_{b}").isNotNull(), F.lit(f"{a},{b}")) for a in kinds for b in kinds]
    found += [F.when(F.col(f"last_{c}") > F.col(f"{a}_{b}"), F.lit(f"{a},{b},{c}")) for a in kinds for b in kinds for c in kinds]
    counts = (following.select("category", "before", F.explode(F.array_compact(F.array(*found))).alias("pattern"))
              .groupBy("category", "pattern").agg(F.count_if("before").alias("before_incident"), F.count_if(~F.col("before")).alias("ordinary"))
              .filter(F.col("before_incident") >= min_incidents))
    totals = tickets.groupBy("category").agg(F.count(F.lit(1)).alias("incidents"))
    return counts.join(totals, "category").select("category", "pattern", "incidents", "before_incident", "ordinary",
                                                  ((F.col("before_incident") + 1) / (F.col("ordinary") + 1)).alias("lift"))
