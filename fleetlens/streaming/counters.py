"""Counter rates and 5-minute mean rates over the live sample feed.

Rates need each sample's predecessor, which may arrive late.  A custom
stateful operator (``applyInPandasWithState``) keeps, per server and
counter, the samples that are not final yet plus the last final one.  A
sample becomes final once the watermark (the greatest ``ts`` seen minus the
delay) passes the end of its bucket; then its rate is computed against its
predecessor and the bucket's mean is emitted once.  State per key is
bounded by the samples of one delay period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetlens.session import new_run_dir
from fleetlens.sources.streams import stream_table
from fleetlens.streaming.common import append_parquet, event_time, run_available

OUTPUT_SCHEMA = T.StructType([
    T.StructField("server_id", T.LongType()), T.StructField("counter_name", T.StringType()),
    T.StructField("bucket_start", T.TimestampNTZType()), T.StructField("mean_rate", T.DoubleType()),
    T.StructField("rate_count", T.LongType()),
])
# Pending samples as parallel arrays, plus the last final sample.
STATE_SCHEMA = T.StructType([
    T.StructField("ts", T.ArrayType(T.LongType())), T.StructField("sid", T.ArrayType(T.LongType())),
    T.StructField("val", T.ArrayType(T.LongType())),
    T.StructField("last_ts", T.LongType()), T.StructField("last_sid", T.LongType()),
    T.StructField("last_val", T.LongType()),
])


def _rates(bucket_us: int):
    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        server_id, counter_name = key
        if state.exists:
            ts, sid, val, last_ts, last_sid, last_val = state.get
            pend = pd.DataFrame({"ts": list(ts), "sid": list(sid), "val": list(val)})
        else:
            pend = pd.DataFrame({"ts": [], "sid": [], "val": []})
            last_ts = last_sid = last_val = None
        frames = [pend] + [pd.DataFrame({"ts": b["ts_us"], "sid": b["sample_id"], "val": b["counter_value"]})
                           for b in batches]
        rows = pd.concat(frames, ignore_index=True).astype("int64")
        rows = rows.drop_duplicates("sid")
        if last_ts is not None:
            # A sample at or before the last final one is too late to place.
            late = (rows["ts"] < last_ts) | ((rows["ts"] == last_ts) & (rows["sid"] <= last_sid))
            rows = rows[~late]
        rows = rows.sort_values(["ts", "sid"], kind="mergesort").reset_index(drop=True)
        wm_us = state.getCurrentWatermarkMs() * 1000
        cutoff = (wm_us // bucket_us) * bucket_us
        final = rows[rows["ts"] < cutoff]
        keep = rows[rows["ts"] >= cutoff]
        out = pd.DataFrame({"server_id": pd.Series(dtype="int64"), "counter_name": pd.Series(dtype="object"),
                            "bucket_start": pd.Series(dtype="datetime64[us]"),
                            "mean_rate": pd.Series(dtype="float64"), "rate_count": pd.Series(dtype="int64")})
        if len(final):
            prev_ts = final["ts"].shift(1)
            prev_val = final["val"].shift(1)
            if last_ts is not None:
                prev_ts.iloc[0], prev_val.iloc[0] = last_ts, last_val
            delta = final["val"] - prev_val
            elapsed = final["ts"] - prev_ts
            rate = np.where((delta >= 0) & (elapsed != 0), delta / (elapsed / 1e6), np.nan)
            frame = pd.DataFrame({"b": (final["ts"] // bucket_us) * bucket_us, "rate": rate})
            g = frame.groupby("b")["rate"].agg(["mean", "count"]).reset_index()
            out = pd.DataFrame({
                "server_id": server_id, "counter_name": counter_name,
                "bucket_start": pd.to_datetime(g["b"], unit="us"),
                "mean_rate": g["mean"].astype("float64"), "rate_count": g["count"].astype("int64")})
            tail = final.iloc[-1]
            last_ts, last_sid, last_val = int(tail["ts"]), int(tail["sid"]), int(tail["val"])
        state.update((keep["ts"].tolist(), keep["sid"].tolist(), keep["val"].tolist(),
                      last_ts, last_sid, last_val))
        if len(keep):
            state.setTimeoutTimestamp(int(((keep["ts"].min() // bucket_us) + 1) * bucket_us // 1000))
        yield out
    return update


def stream_counter_rates(samples_stream: DataFrame, bucket_minutes: int = 5, delay: str = "30 minutes") -> DataFrame:
    """Mean per-second rate of cumulative counters per 5-minute bucket, as a stream.

    Repeats by ``sample_id`` count once.  Buckets are emitted once, after the
    watermark passes their end; samples behind the last final sample of
    their counter are dropped.
    """
    c = (samples_stream.filter((F.col("counter_kind") == "cumulative") & F.col("counter_value").isNotNull())
         .withColumn("_t", event_time("ts")).withWatermark("_t", delay)
         .withColumn("ts_us", F.unix_micros("_t"))
         .select("server_id", "counter_name", "_t", "ts_us", "sample_id", "counter_value"))
    bucket_us = bucket_minutes * 60 * 1_000_000
    return c.groupBy("server_id", "counter_name").applyInPandasWithState(
        _rates(bucket_us), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


def run_stream_counter_rates(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    store = store or new_run_dir(spark, "stream_counter_rates")
    q = append_parquet(stream_counter_rates(stream_table(spark, data_dir, "perf_counters")),
                       f"{store}/counter_rates", f"{store}/_checkpoints/counter_rates")
    run_available(q)
    return spark.read.schema(OUTPUT_SCHEMA).parquet(f"{store}/counter_rates")
