"""Grouping, forecasts and scores on rows built by the tests, with known answers."""

import datetime as dt
import random

from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators import models as md
from fleetlens.operators import risk

T0 = dt.datetime(2026, 12, 1)


def test_statement_families_follow_cost_profiles(spark):
    rows = []
    for i in range(6):
        # Cheap lookups and expensive scans with the same words.
        rows += [(1, f"select a from t where id = ?{'' if i else ''}", 100 + i, 10, 5)] * 20
        rows += [(2, "select a from t where id = ?", 9_000_000 + i, 8_000_000, 3_000_000)] * 20
    df = spark.createDataFrame(
        [(s, shape + (" " + "x" * i), d, c, r) for i, (s, shape, d, c, r) in enumerate(rows)],
        "server_id long, shape string, duration_us long, cpu_us long, logical_reads long")
    out = md.statement_clusters(df, k=2, text_features=8)
    assert out.count() == df.select("shape").distinct().count()
    fam = {r.family for r in out.filter(F.col("avg_duration_us") > 1e6).collect()}
    other = {r.family for r in out.filter(F.col("avg_duration_us") < 1e6).collect()}
    assert len(fam) == 1 and len(other) == 1 and fam != other


def test_server_clusters_recover_separated_groups(spark):
    rows = []
    for sid in range(1, 21):
        busy = sid <= 10
        rows.append((sid, 90.0 if busy else 5.0, 500.0 if busy else 5.0, 100.0, 0.0, 5000.0 if busy else 10.0,
                     50.0, 400.0 if busy else 1.0, 2.0, 1e5 if busy else 10.0, 1.0, 2000.0 if busy else 50.0))
    feats = spark.createDataFrame(rows, ["server_id"] + md.WORKLOAD_FEATURES)
    out = {r.server_id: r.cluster for r in md.server_workload_clusters(feats, k=2).collect()}
    assert len({out[s] for s in range(1, 11)}) == 1 and len({out[s] for s in range(11, 21)}) == 1
    assert out[1] != out[11]


def test_cpu_forecast_repeats_a_stable_daily_pattern(spark):
    rows = []
    sid = 0
    for day in range(10):
        for hour in range(24):
            sid += 1
            rows.append((sid, 1, "cpu_percent", "gauge", T0 + dt.timedelta(days=day, hours=hour, minutes=10), hour * 3))
    df = spark.createDataFrame(rows, schemas.PERF_COUNTERS)
    out = md.cpu_forecast(df).collect()
    assert len(out) == 24
    for r in out:
        assert abs(r.forecast_cpu - r.forecast_hour.hour * 3) < 1e-6
        assert r.history_points == 7 or r.history_points == 6


def test_lag_forecast_flags_a_stalled_job_only(spark):
    as_of = dt.datetime(2027, 1, 1)
    rows = []
    cid = 0
    for m in range(0, 360, 10):
        t = as_of - dt.timedelta(minutes=360 - m)
        cid += 1
        rows.append((cid, 1, "healthy", "a", t, t + dt.timedelta(seconds=5)))
        cid += 1
        rows.append((cid, 1, "stalled", "a", t, None))
    out = {r.job_name: r for r in md.replication_lag_forecast(
        spark.createDataFrame(rows, schemas.REPL_COMMANDS), as_of).collect()}
    assert out["stalled"].will_be_late and not out["healthy"].will_be_late
    assert out["healthy"].pending_count == 0 and out["stalled"].pending_count == 36


def test_risk_is_learned_from_earlier_weeks(spark):
    # Made up: servers below 10 have an incident whenever they raised errors the week before.
    as_of, rng = dt.datetime(2027, 1, 1), random.Random(4)
    tickets, events, number = [], [], 0
    for week in range(13):
        end = as_of - dt.timedelta(days=7 * week)
        for s in range(60):
            if s < 10 and rng.random() < 0.5:
                number += 1
                events.append((s, end - dt.timedelta(days=2), "error_raised", False))
                if week:
                    tickets.append((number, s, end + dt.timedelta(days=3)))
            elif s >= 10 and rng.random() < 0.04:
                number += 1
                tickets.append((number, s, end - dt.timedelta(days=1)))
    servers = spark.range(60).select(F.col("id").alias("server_id"))
    incidents = spark.createDataFrame(tickets, "incident_id long, server_id long, opened_at timestamp_ntz")
    parsed = spark.createDataFrame(events, "server_id long, received_at timestamp_ntz, event_name string, is_malformed boolean")
    got = {r.method: r for r in risk.risk_backtest(servers, incidents, parsed, as_of).collect()}
    learned, again = got["learned"], got["same as last week"]
    assert learned.alerts == again.alerts and learned.precision > again.precision + 0.2 and learned.recall > again.recall
    now = risk.server_risk_score(servers, incidents, parsed, as_of).orderBy("rank").collect()
    warned = {s for s, at, *_ in events if at > as_of - dt.timedelta(days=7)}
    assert len(now) == 60 and {r.server_id for r in now[:len(warned)]} == warned
    quiet = risk.server_risk_score(servers, incidents.limit(0), parsed.limit(0), as_of).collect()
    assert len(quiet) == 60 and all(r.risk is None for r in quiet)


def test_what_arrives_later_does_not_count(spark):
    as_of = dt.datetime(2027, 1, 1)
    incidents = spark.createDataFrame([(1, 1, as_of - dt.timedelta(days=7)), (2, 1, as_of)], "incident_id long, server_id long, opened_at timestamp_ntz")
    parsed = spark.createDataFrame([(1, as_of + dt.timedelta(hours=1), "attention", False), (1, as_of - dt.timedelta(hours=1), "attention", False)],
                                   "server_id long, received_at timestamp_ntz, event_name string, is_malformed boolean")
    got = {r.week: (r.incidents, r.attentions) for r in risk.weekly_signals(incidents, parsed, as_of).collect()}
    assert got == {0: (1, 1)}
