"""Workload grouping and forecasts built on the monitoring data.

Feature tables are aggregated with Spark SQL (one row per statement shape or
per server), then Spark ML fits the model on the executors: k-means for
grouping, seasonal means and least-squares trends for forecasts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, RegexTokenizer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.common import seconds_between, small_distinct_count, ts_lit
from fleetlens.session import shared_dir


def _materialise(df: DataFrame) -> DataFrame:
    """Checkpoint a feature table (one row per shape or server) to the shared
    folder, so the model stages do not recompute it from the raw tables and
    a lost executor does not either."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _log1p(c):
    return F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)))


def statement_clusters(stmts: DataFrame, k: int = 8, seed: int = 7, text_features: int = 64) -> DataFrame:
    """Group statement shapes into workload families by text and cost profile.

    Features per shape: hashed word counts of the shape text plus the log of
    executions, mean duration, mean CPU and mean logical reads, standardised
    and clustered with k-means.  Returns one row per shape with its family.
    """
    shapes = stmts.groupBy("shape").agg(
        F.count(F.lit(1)).alias("executions"), F.avg("duration_us").alias("avg_duration_us"),
        F.avg("cpu_us").alias("avg_cpu_us"), F.avg("logical_reads").alias("avg_logical_reads"),
        small_distinct_count("server_id").alias("server_count"))
    feats = _materialise(shapes.select("*", *[_log1p(c).alias("_l_" + c) for c in
                                              ("executions", "avg_duration_us", "avg_cpu_us", "avg_logical_reads")]))
    stages = [
        RegexTokenizer(inputCol="shape", outputCol="_tok", pattern=r"[^a-z_]+", toLowercase=True),
        HashingTF(inputCol="_tok", outputCol="_tf", numFeatures=text_features, binary=True),
        VectorAssembler(inputCols=["_tf", "_l_executions", "_l_avg_duration_us", "_l_avg_cpu_us",
                                   "_l_avg_logical_reads"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=False, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="family"),
    ]
    model = Pipeline(stages=stages).fit(feats)
    out = model.transform(feats)
    return out.select("shape", F.col("family").cast("int").alias("family"), "executions", "avg_duration_us",
                      "avg_cpu_us", "avg_logical_reads", "server_count")


def server_workload_features(rates: DataFrame, counters: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per server: mean counter levels and rates, and event activity per day."""
    gauges = (counters.dropDuplicates().filter((F.col("counter_kind") == "gauge") & F.col("counter_value").isNotNull())
              .groupBy("server_id").pivot("counter_name", ["cpu_percent", "user_connections",
                                                           "page_life_expectancy", "memory_grants_pending"])
              .agg(F.avg("counter_value")))
    rate_means = (rates.filter(F.col("rate").isNotNull()).groupBy("server_id")
                  .pivot("counter_name", ["batch_requests", "compilations", "page_reads", "lock_waits"])
                  .agg(F.avg("rate")))
    ev = (parsed.filter(~F.col("is_malformed")).groupBy("server_id")
          .agg((F.count_if(F.col("event_name").isin("statement_done", "rpc_done"))
                / F.greatest(small_distinct_count(F.to_date("ts")), F.lit(1))).alias("statements_per_day"),
               (F.count_if(F.col("event_name") == "error_raised")
                / F.greatest(small_distinct_count(F.to_date("ts")), F.lit(1))).alias("errors_per_day"),
               F.avg("duration_us").alias("avg_duration_us")))
    return gauges.join(rate_means, "server_id", "full_outer").join(ev, "server_id", "full_outer")


WORKLOAD_FEATURES = ["cpu_percent", "user_connections", "page_life_expectancy", "memory_grants_pending",
                     "batch_requests", "compilations", "page_reads", "lock_waits", "statements_per_day",
                     "errors_per_day", "avg_duration_us"]


def server_workload_clusters(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group servers with similar workload profiles (k-means on log-scaled features)."""
    logged = _materialise(features.select("server_id", *[_log1p(c).alias("_l_" + c) for c in WORKLOAD_FEATURES],
                                          *WORKLOAD_FEATURES))
    stages = [VectorAssembler(inputCols=["_l_" + c for c in WORKLOAD_FEATURES], outputCol="_raw"),
              StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
              KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")]
    out = Pipeline(stages=stages).fit(logged).transform(logged)
    return out.select("server_id", F.col("cluster").cast("int").alias("cluster"), *WORKLOAD_FEATURES)


def cpu_forecast(counters: DataFrame, history_days: int = 7) -> DataFrame:
    """Next-day hourly CPU per server from the same hour of the last days.

    Hourly means of ``cpu_percent`` form the history; the forecast for each
    of the 24 hours after a server's last full hour is the mean of that hour
    of day over the previous ``history_days`` days, plus the server's
    least-squares daily trend over that span.  An hour of day without history
    has no forecast (NULL).
    """
    cpu = (counters.dropDuplicates().filter((F.col("counter_name") == "cpu_percent") & F.col("counter_value").isNotNull())
           .groupBy("server_id", F.window("ts", "1 hour").start.alias("hour_start"))
           .agg(F.avg("counter_value").alias("cpu")))
    last = cpu.groupBy("server_id").agg(F.max("hour_start").alias("_last"))
    recent = (cpu.join(last, "server_id")
              .filter(F.col("hour_start") > F.timestamp_add("DAY", F.lit(-history_days), F.col("_last")))
              .withColumn("_day", seconds_between("_last", "hour_start") / F.lit(86400.0)))
    profile = recent.groupBy("server_id", F.hour("hour_start").alias("_hod")).agg(
        F.avg("cpu").alias("_mean_cpu"), F.count(F.lit(1)).alias("history_points"),
        F.avg("_day").alias("_hod_day"))
    # The trend is fitted to what the daily profile leaves unexplained, so an
    # uneven number of past days per hour does not read as a trend.
    resid = (recent.withColumn("_hod", F.hour("hour_start")).join(profile, ["server_id", "_hod"])
             .withColumn("_r", F.col("cpu") - F.col("_mean_cpu")))
    trend = resid.groupBy("server_id").agg(
        F.when(F.var_pop("_day") > 0, F.covar_pop("_r", "_day") / F.var_pop("_day")).alias("_slope_per_day"))
    steps = last.select("server_id", "_last", F.explode(F.sequence(F.lit(1), F.lit(24))).alias("_h"))
    fc = (steps.withColumn("forecast_hour", F.timestamp_add("HOUR", F.col("_h"), F.col("_last")))
          .withColumn("_hod", F.hour("forecast_hour"))
          .join(profile, ["server_id", "_hod"], "left").join(trend, "server_id", "left"))
    days_ahead = F.col("_h") / F.lit(24.0) + F.lit(0.0) - F.col("_hod_day")
    value = F.col("_mean_cpu") + F.coalesce(F.col("_slope_per_day"), F.lit(0.0)) * days_ahead
    return fc.select("server_id", "forecast_hour",
                     F.when(value.isNotNull(), F.least(F.greatest(value, F.lit(0.0)), F.lit(100.0))).alias("forecast_cpu"),
                     F.coalesce("history_points", F.lit(0)).cast("long").alias("history_points"))


def replication_lag_forecast(commands: DataFrame, as_of, horizon_hours: float = 6.0,
                             recent_hours: float = 6.0, max_lag_s: float = 3600.0) -> DataFrame:
    """Jobs expected to be late ``horizon_hours`` after ``as_of``.

    Uses each job's pending backlog at ``as_of`` and its delivery and commit
    rates over the last ``recent_hours``.  The lag to expect is the time the
    backlog left at the horizon takes at the job's delivery rate; a job that
    has stopped delivering falls behind by the whole horizon.
    """
    a = ts_lit(as_of)
    start = F.timestamp_add("SECOND", F.lit(int(-recent_hours * 3600)), a)
    c = commands.filter(F.col("committed_at") <= a)
    delivered = F.col("delivered_at").isNotNull() & (F.col("delivered_at") <= a)
    g = c.groupBy("server_id", "job_name").agg(
        F.count_if(~delivered).alias("pending_count"),
        F.min(F.when(~delivered, F.col("committed_at"))).alias("_oldest"),
        (F.count_if(F.col("committed_at") > start) / F.lit(recent_hours)).alias("commit_rate_per_h"),
        (F.count_if(delivered & (F.col("delivered_at") > start)) / F.lit(recent_hours)).alias("delivery_rate_per_h"))
    lag_now = F.coalesce(seconds_between("_oldest", a), F.lit(0.0))
    net = F.col("delivery_rate_per_h") - F.col("commit_rate_per_h")
    hours_to_drain = (F.when(F.col("pending_count") == 0, F.lit(0.0))
                      .when(net > 0, F.col("pending_count") / net))
    left = F.greatest(F.col("pending_count") - net * F.lit(horizon_hours), F.lit(0.0))
    predicted = (F.when(F.col("delivery_rate_per_h") > 0, left / F.col("delivery_rate_per_h") * F.lit(3600.0))
                 .when(F.col("pending_count") == 0, F.lit(0.0))
                 .otherwise(lag_now + F.lit(horizon_hours * 3600.0)))
    return g.select("server_id", "job_name", "pending_count", "commit_rate_per_h", "delivery_rate_per_h",
                    lag_now.alias("lag_s"), hours_to_drain.alias("hours_to_drain"),
                    predicted.alias("predicted_lag_s"), (predicted > F.lit(max_lag_s)).alias("will_be_late"))
