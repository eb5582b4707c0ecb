"""Performance counters: rates, rollups, restarts, gaps and anomalies.

Counters are either ``cumulative`` (monotonic until the server restarts) or
``gauge`` (a level).  Samples may repeat and arrive late or out of order;
every result depends only on the set of distinct samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.common import (
    micros_between, previous_rows_stats, previous_values, small_distinct_count, whole_seconds_between,
)


def counter_rates(counters: DataFrame) -> DataFrame:
    """Per-second rates of cumulative counters, allowing for resets.

    Per server and counter ordered by ``ts, sample_id``: ``delta``,
    ``elapsed_us``, ``is_reset`` (delta < 0) and ``rate``.  The previous
    sample is found per key and day with a carry-over between days, so a busy
    server's counters spread over many tasks.
    """
    c = (counters.dropDuplicates()
         .filter((F.col("counter_kind") == "cumulative") & F.col("counter_value").isNotNull())
         .select("sample_id", "server_id", "counter_name", "ts", "counter_value"))
    p = previous_values(c, ["server_id", "counter_name"], ["ts", "sample_id"], F.to_date("ts"),
                        ["ts", "counter_value"])
    delta = F.col("counter_value") - F.col("prev_counter_value")
    elapsed = micros_between("prev_ts", "ts")
    out = p.withColumn("delta", delta).withColumn("elapsed_us", elapsed).withColumn(
        "is_reset", F.col("delta") < 0)
    rate = F.when(~F.col("is_reset") & (F.col("elapsed_us") != 0),
                  F.col("delta") / (F.col("elapsed_us") / F.lit(1e6)))
    return out.select("sample_id", "server_id", "counter_name", "ts", "counter_value", "delta",
                      "elapsed_us", "is_reset", rate.alias("rate"))


def gauges(counters: DataFrame) -> DataFrame:
    return counters.dropDuplicates().filter(F.col("counter_kind") == "gauge")


def metric_rollup(gauge_rows: DataFrame, bucket: str = "15 minutes", exact: bool = True,
                  accuracy: int = 10000) -> DataFrame:
    """Count, min, mean, max and 95th percentile per server, counter and bucket.

    The exact percentile interpolates linearly between the sorted values;
    with ``exact=False`` it is ``percentile_approx`` (a mergeable sketch with
    rank error about 1/accuracy), which is the choice for long histories.
    """
    v = F.col("counter_value")
    p95 = (F.percentile(v, 0.95).alias("p95") if exact
           else F.percentile_approx(v, 0.95, accuracy).cast("double").alias("approx_p95"))
    return (gauge_rows.groupBy("server_id", "counter_name", F.window("ts", bucket).start.alias("bucket_start"))
            .agg(F.count(v).alias("sample_count"), F.min(v).alias("min_value"),
                 F.max(v).alias("max_value"), F.avg(v).alias("mean_value"), p95))


def server_restarts(rates: DataFrame, within_s: int = 600, min_counters: int = 2) -> DataFrame:
    """Restarts: resets of one server chained within ``within_s`` seconds."""
    r = rates.filter(F.col("is_reset")).select("server_id", "counter_name", "ts", "sample_id")
    w = Window.partitionBy("server_id").orderBy("ts", "sample_id")
    gap = micros_between(F.lag("ts").over(w), F.col("ts"))
    starts = r.withColumn("_new", F.when(gap.isNull() | (gap > F.lit(within_s * 1_000_000)), 1).otherwise(0))
    grp = starts.withColumn("_g", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (grp.groupBy("server_id", "_g")
            .agg(F.min("ts").alias("first_reset"), small_distinct_count("counter_name").alias("counters_reset"))
            .filter(F.col("counters_reset") >= min_counters)
            .select("server_id", "first_reset", "counters_reset"))


def sampling_gaps(counters: DataFrame, min_gap_s: int = 1800) -> DataFrame:
    """Periods longer than ``min_gap_s`` without any sample from a server.

    Works on distinct (server, ts) values; the previous timestamp is found per
    server and day with a carry-over, so a hub server is not one task.
    """
    t = counters.select("server_id", "ts").distinct()
    p = previous_values(t, ["server_id"], ["ts"], F.to_date("ts"), ["ts"])
    return (p.filter(F.col("prev_ts").isNotNull()
                     & (micros_between("prev_ts", "ts") > F.lit(min_gap_s * 1_000_000)))
            .select("server_id", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"),
                    whole_seconds_between("prev_ts", "ts").alias("gap_s")))


def hourly_load_profile(rates: DataFrame, counters: DataFrame) -> DataFrame:
    """Mean batch-request rate and mean CPU per server and hour of day."""
    r = (rates.filter((F.col("counter_name") == "batch_requests") & F.col("rate").isNotNull())
         .select("server_id", F.hour("ts").alias("hour"), F.col("rate").alias("_r"),
                 F.lit(None).cast("double").alias("_c")))
    c = (counters.dropDuplicates()
         .filter((F.col("counter_name") == "cpu_percent") & F.col("counter_value").isNotNull())
         .select("server_id", F.hour("ts").alias("hour"), F.lit(None).cast("double").alias("_r"),
                 F.col("counter_value").cast("double").alias("_c")))
    return (r.unionByName(c).groupBy("server_id", F.col("hour").cast("int").alias("hour"))
            .agg(F.avg("_r").alias("mean_batch_rate"), F.count("_r").alias("rate_samples"),
                 F.avg("_c").alias("mean_cpu"), F.count("_c").alias("cpu_samples")))


def cpu_rate_correlation(rates: DataFrame, counters: DataFrame, bucket: str = "5 minutes",
                         min_pairs: int = 3) -> DataFrame:
    """Pearson correlation and slope of CPU on batch rate per server."""
    r = (rates.filter((F.col("counter_name") == "batch_requests") & F.col("rate").isNotNull())
         .groupBy("server_id", F.window("ts", bucket).start.alias("_b")).agg(F.avg("rate").alias("x")))
    c = (counters.dropDuplicates()
         .filter((F.col("counter_name") == "cpu_percent") & F.col("counter_value").isNotNull())
         .groupBy("server_id", F.window("ts", bucket).start.alias("_b"))
         .agg(F.avg(F.col("counter_value").cast("double")).alias("y")))
    pairs = r.join(c, ["server_id", "_b"])
    g = pairs.groupBy("server_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"),
        F.covar_pop("x", "y").alias("_cxy"))
    pearson = F.when((F.col("_vx") > 0) & (F.col("_vy") > 0),
                     F.col("_cxy") / F.sqrt(F.col("_vx") * F.col("_vy")))
    slope = F.when(F.col("_vx") > 0, F.col("_cxy") / F.col("_vx") * F.lit(1000.0))
    return g.filter(F.col("pairs") >= min_pairs).select(
        "server_id", "pairs", pearson.alias("pearson"), slope.alias("cpu_per_1k_batches"))


def metric_anomalies(gauge_rows: DataFrame, baseline_rows: int = 288, min_rows: int = 30,
                     threshold: float = 4.0) -> DataFrame:
    """Gauge samples more than ``threshold`` standard deviations from their recent past.

    The baseline is the previous ``baseline_rows`` samples of the same server
    and counter, computed with bounded window partitions (see
    ``previous_rows_stats``) so a busy counter is not one task.
    """
    g = gauge_rows.filter(F.col("counter_value").isNotNull())
    h = previous_rows_stats(g, ["server_id", "counter_name"], ["ts", "sample_id"], F.to_date("ts"),
                            "counter_value", baseline_rows)
    v = F.col("counter_value").cast("double")
    z = (v - F.col("_prev_mean")) / F.col("_prev_std")
    return (h.filter((F.col("_prev_n") >= min_rows) & (F.col("_prev_std") > 0))
            .withColumn("zscore", z).filter(F.abs("zscore") > threshold)
            .select("sample_id", "server_id", "counter_name", "ts", "counter_value",
                    F.col("_prev_mean").alias("baseline_mean"), F.col("_prev_std").alias("baseline_std"),
                    "zscore"))


# Sketches of this size hold under 2,000 values and rank them to within 0.5 % (at 99 % confidence).
SKETCH_K = 600
SPAN_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def counter_summaries(counters: DataFrame) -> DataFrame:
    """One small row per gauge counter and day: exact count, extremes and sum, and a quantile sketch.

    Sketches merge, so any run of days can be answered from these rows alone.
    """
    c = (counters.filter((F.col("counter_kind") == "gauge") & F.col("counter_value").isNotNull())
         .dropDuplicates(["sample_id"]))
    return c.groupBy("server_id", "counter_name", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("samples"), F.min("counter_value").alias("min_value"), F.max("counter_value").alias("max_value"),
        F.sum("counter_value").alias("total"), F.kll_sketch_agg_bigint("counter_value", SKETCH_K).alias("sketch"))


def span_percentiles(summaries: DataFrame, spans: DataFrame) -> DataFrame:
    """Count, extremes, mean and percentiles of every counter over ``spans`` (span, from_day, to_day).

    Reads daily summaries only.  Spans are few; each takes the days it covers.
    """
    s = (summaries.join(F.broadcast(spans), F.col("day").between(F.col("from_day"), F.col("to_day")))
         .groupBy("server_id", "counter_name", "span", "from_day", "to_day").agg(
             F.sum("samples").alias("samples"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
             F.sum("total").alias("total"), F.kll_merge_agg_bigint("sketch", SKETCH_K).alias("sketch")))
    return s.select("server_id", "counter_name", "span", "from_day", "to_day", "samples", "min_value", "max_value",
                    (F.col("total") / F.col("samples")).alias("mean_value"),
                    *[F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name) for name, q in SPAN_PERCENTILES.items()])
