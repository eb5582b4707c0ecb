"""Extended events: parsing, summaries, statements, errors, blocking and deadlocks.

Events arrive as raw XML payloads, possibly more than once (a redelivery has
the same ``event_id`` and payload and a later ``received_at``).  Everything
here starts from ``parse_events``, which keeps one row per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.common import name_key, seconds_between, small_distinct_count, ts_lit
from fleetlens.functions.events import (
    EVENT_FIELDS, is_malformed, parse_deadlock, parse_payload, statement_shape, statement_text,
    typed_field, with_parsed,
)

STATEMENT_EVENTS = ["statement_done", "rpc_done"]


def first_deliveries(xevents: DataFrame) -> DataFrame:
    """One row per ``event_id``: the delivery with the earliest ``received_at``.

    An aggregate (``min_by``) instead of a window, so redeliveries collapse in
    the map-side combine before the shuffle.
    """
    cols = [c for c in xevents.columns if c not in ("event_id", "received_at")]
    first = F.min_by(F.struct("received_at", *cols), "received_at")
    return (xevents.groupBy("event_id").agg(first.alias("_d"))
            .select("event_id", "_d.*").select(*xevents.columns))


def parse_events(xevents: DataFrame, fields: dict[str, str] = EVENT_FIELDS,
                 dedupe: bool = True, columns: list[str] | None = None) -> DataFrame:
    """Typed columns from raw payloads, one row per event, malformed rows flagged.

    Adds ``event_name``, one column per entry of ``fields`` (name -> type),
    ``statement_text`` and ``is_malformed``.  The first occurrence of a
    repeated field wins; a value that is not a valid number is NULL.
    Payloads are parsed where they are read; only typed columns (those named
    in ``columns``, if given) are shuffled to collapse redeliveries.
    """
    x = xevents
    p = (with_parsed(x, parse_payload(F.col("payload")))
         .withColumn("is_malformed", is_malformed(F.col("_p"), F.col("payload"))))
    ok = ~F.col("is_malformed")
    typed = [F.when(ok, typed_field(F.col("_p"), name, dtype)).alias(name) for name, dtype in fields.items()]
    keep = [c for c in x.columns if c != "payload"]
    out = p.select(*keep, F.when(ok, F.col("_p._name")).alias("event_name"), *typed,
                   F.when(ok, statement_text(F.col("_p"))).alias("statement_text"), "is_malformed")
    if columns:
        out = out.select("event_id", "received_at", *[c for c in columns if c not in ("event_id", "received_at")])
    return first_deliveries(out) if dedupe else out


def event_summary(parsed: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Event count and durations per bucket, server and event name."""
    return (parsed.filter(~F.col("is_malformed"))
            .groupBy(F.window("ts", bucket).start.alias("bucket_start"), "server_id", "event_name")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.sum("duration_us").alias("total_duration_us"),
                 F.max("duration_us").alias("max_duration_us")))


def top_event_sources(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` server and event-name pairs with the most events per bucket.

    Ranked per bucket; a bucket holds one row per pair active in that hour,
    which is bounded by the fleet size, not by event volume.
    """
    w = Window.partitionBy("bucket_start").orderBy(F.desc("event_count"), "server_id", "event_name")
    return (summary.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
            .select("bucket_start", "rank", "server_id", "event_name", "event_count", "total_duration_us"))


def statements(parsed: DataFrame) -> DataFrame:
    """Statement events with text, plus their normalised ``shape``."""
    return (parsed.filter(~F.col("is_malformed") & F.col("event_name").isin(STATEMENT_EVENTS)
                          & F.col("statement_text").isNotNull())
            .withColumn("shape", statement_shape(F.col("statement_text"))))


def top_statements(stmts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` statement shapes with the largest total duration.

    Aggregated per shape first (map-side combined), then a top-k over one row
    per shape.
    """
    g = stmts.groupBy("shape").agg(
        F.count(F.lit(1)).alias("executions"),
        F.sum("duration_us").alias("total_duration_us"),
        F.sum("cpu_us").alias("total_cpu_us"),
        F.sum("logical_reads").alias("total_logical_reads"),
        small_distinct_count("server_id").alias("server_count"))
    w = Window.orderBy(F.desc_nulls_last("total_duration_us"), "shape")
    top = g.orderBy(F.desc_nulls_last("total_duration_us"), "shape").limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "shape", "executions",
                      "total_duration_us", "total_cpu_us", "total_logical_reads", "server_count")


def error_summary(parsed: DataFrame) -> DataFrame:
    """Raised errors per server, day and error number."""
    e = parsed.filter(~F.col("is_malformed") & (F.col("event_name") == "error_raised"))
    return (e.groupBy("server_id", F.to_date("ts").alias("day"), "error_number")
            .agg(F.count(F.lit(1)).alias("error_count"),
                 F.max("severity").alias("max_severity"),
                 small_distinct_count(name_key("database_name")).alias("database_count"),
                 F.min_by("message", F.struct("ts", "event_id")).alias("sample_message")))


def blocking_chains(parsed: DataFrame) -> DataFrame:
    """Blocking chains (reports sharing server and ts) and their head blockers.

    Head blockers are blocking spids that are not blocked in the same chain,
    found with set functions over the chain's distinct spids; the blocked
    count is the size of the blocked set, so the whole chain is one
    aggregation without a distinct-aggregate rewrite.
    """
    r = parsed.filter(~F.col("is_malformed") & (F.col("event_name") == "blocked_report"))
    g = r.groupBy("server_id", "ts").agg(
        F.count(F.lit(1)).alias("report_count"),
        F.collect_set("blocked_spid").alias("_blocked"),
        F.collect_set("blocking_spid").alias("_blocking"),
        F.max("duration_us").alias("max_wait_us"),
        F.max_by(F.struct("database_name"), F.struct(F.col("duration_us"), F.negative("event_id")))
        .alias("_db"))
    return g.select("server_id", "ts", "report_count", F.size("_blocked").cast("long").alias("blocked_count"),
                    F.array_sort(F.array_except("_blocking", "_blocked")).alias("head_blockers"),
                    "max_wait_us", F.col("_db.database_name").alias("database_name"))


def deadlock_victims(xevents: DataFrame) -> DataFrame:
    """Victim spid, process count and victim statement of each deadlock."""
    x = with_parsed(first_deliveries(xevents), parse_payload(F.col("payload")))
    x = x.filter(~is_malformed(F.col("_p"), F.col("payload")) & (F.col("_p._name") == "deadlock_report"))
    x = with_parsed(x, parse_deadlock(F.col("payload")), "_g")
    graph = F.get(F.filter(F.col("_g.data"), lambda d: d["_name"] == F.lit("graph")), 0)["value"]["deadlock"]
    victim_id = F.get(graph["victim-list"]["victimProcess"], 0)["_id"]
    procs = graph["process-list"]["process"]
    victim = F.get(F.filter(procs, lambda pr: pr["_id"] == victim_id), 0)
    return x.select(
        "event_id", "server_id", "ts",
        victim["_spid"].try_cast("int").alias("victim_spid"),
        F.coalesce(F.size(procs), F.lit(0)).cast("int").alias("process_count"),
        victim["inputbuf"].alias("victim_statement"))


def event_delivery_lag(xevents: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per server and receive day: deliveries, repeats, late and future events."""
    delay = seconds_between("ts", "received_at")
    return (xevents.groupBy("server_id", F.to_date("received_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("delivery_count"),
                 F.countDistinct("event_id").alias("event_count"),
                 F.count_if(delay > F.lit(float(late_after_s))).alias("late_count"),
                 F.count_if(F.col("ts") > F.col("received_at")).alias("future_count"),
                 F.max(delay).alias("max_delay_s"))
            .select("server_id", "day", "delivery_count", "event_count",
                    (F.col("delivery_count") - F.col("event_count")).alias("redelivered"),
                    "late_count", "future_count", "max_delay_s"))


def approx_distinct_statements(stmts: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct statement shapes per server and day.

    A mergeable HyperLogLog sketch per group (relative error about 1.6% at
    ``lg_k`` 12); small groups are counted exactly by the sketch's list mode.
    """
    return (stmts.groupBy("server_id", F.to_date("ts").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("shape", lg_k)).alias("approx_shapes")))


def statement_regressions(stmts: DataFrame, recent_start, recent_end, baseline_start,
                          min_events: int = 5, ratio: float = 2.0) -> DataFrame:
    """Shapes whose mean duration on a server rose by ``ratio`` or more."""
    rs, re_, bs = ts_lit(recent_start), ts_lit(recent_end), ts_lit(baseline_start)
    s = stmts.filter(F.col("duration_us").isNotNull() & (F.col("ts") >= bs) & (F.col("ts") < re_))
    recent = F.col("ts") >= rs
    g = s.groupBy("server_id", "shape").agg(
        F.count_if(recent).alias("recent_count"),
        F.count_if(~recent).alias("baseline_count"),
        F.avg(F.when(recent, F.col("duration_us"))).alias("recent_avg_us"),
        F.avg(F.when(~recent, F.col("duration_us"))).alias("baseline_avg_us"))
    return (g.filter((F.col("recent_count") >= min_events) & (F.col("baseline_count") >= min_events)
                     & (F.col("recent_avg_us") >= F.lit(ratio) * F.col("baseline_avg_us")))
            .select("server_id", "shape", "recent_count", "baseline_count", "recent_avg_us",
                    "baseline_avg_us", F.try_divide("recent_avg_us", "baseline_avg_us").alias("ratio")))
