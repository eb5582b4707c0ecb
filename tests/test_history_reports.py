"""Load shifts, renamed columns and stored counter summaries against brute force."""

import datetime as dt
import itertools
import os
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlens.operators import renames, shifts
from fleetlens.plans import jobs, reports


def plain_segments(values, penalty, shortest):
    """Best cutting by trying every earlier cut for every end."""
    n = len(values)
    best = {0: (0.0, 0, [])}
    for end in range(shortest, n + 1):
        options = [(best[s][0] + penalty + float(np.var(values[s:end])) * (end - s), best[s][1] + 1, best[s][2] + [s])
                   for s in best if end - s >= shortest]
        least = min(o[0] for o in options)
        best[end] = min((o for o in options if o[0] <= least + 1e-7), key=lambda o: o[1:])
    return best[n][2] if n >= 2 * shortest else [0]


def test_segments_are_the_cheapest():
    rng = np.random.default_rng(1)
    for trial in range(150):
        n, shortest = int(rng.integers(1, 90)), int(rng.integers(1, 12))
        values = np.repeat(rng.integers(0, 9, 90), int(rng.integers(1, 30)))[:n].astype(float)
        if trial % 3:
            values += rng.normal(0, 1, n)
        penalty = float(rng.choice([0.0, 1.0, 10.0]))
        if n < shortest:
            continue
        got, want = shifts.level_segments(values, penalty, shortest), plain_segments(values, penalty, shortest)

        def price(starts):
            return sum(penalty + np.var(v) * len(v) for v in np.split(values, starts[1:]))
        assert got == want or (penalty == 0 and trial % 3 and abs(price(got) - price(want)) < 1e-6), (trial, got, want)


def test_series_of_any_lengths_are_cut_together_as_each_alone():
    rng = np.random.default_rng(3)
    for trial in range(40):
        shortest = int(rng.integers(1, 9))
        series = [np.repeat(rng.integers(0, 9, 60), int(rng.integers(4, 20)))[:n] + (0.0 if trial % 2 else rng.normal(0, 1, n))
                  for n in rng.integers(shortest, 60, 5)]
        penalties = rng.choice([1.0, 10.0], 5)
        assert shifts.cut_together(series, penalties, shortest) == [
            plain_segments(v, p, shortest) for v, p in zip(series, penalties)]


def test_many_servers_share_a_cut_and_keep_their_own_hours(monkeypatch):
    calls = []
    monkeypatch.setattr(shifts, "TOGETHER", 300)
    monkeypatch.setattr(shifts, "cut_together", lambda v, p, cut=shifts.cut_together: calls.append(len(v)) or cut(v, p))
    start, sizes = np.datetime64("2026-12-01T00", "us"), [60, 1, 100, 2000, 30, 40] * 5
    ids = np.repeat(np.arange(len(sizes)), sizes)
    hour = np.concatenate([np.arange(n) for n in sizes])
    level = np.where(hour >= 30, 9.0, 0.0) + hour % 2
    rows = pa.table({"server_id": ids, "hour_start": start + hour.astype("timedelta64[h]"), "cpu_percent": level, "level": level})
    got = pa.Table.from_batches(shifts._segments(iter(rows.to_batches(max_chunksize=70)))).to_pylist()
    hours = {}
    for r in got:
        hours.setdefault(r["server_id"], []).append(r["hours"])
        assert r["segment"] == len(hours[r["server_id"]]) and (r["shift"] is None) == (r["segment"] == 1)
        assert r["last_hour"] - r["first_hour"] == dt.timedelta(hours=r["hours"] - 1)
    assert list(hours.values()) == [[30, n - 30] if n >= 54 else [n] for n in sizes]
    assert max(calls) > 1


def test_planted_shifts_are_found_and_steady_load_has_none(spark):
    rng = random.Random(2)
    start, rows = dt.datetime(2026, 12, 1), []
    for h in range(24 * 21):
        rhythm = 10 if (start + dt.timedelta(hours=h)).hour in range(8, 18) else 0
        rows.append((1, start + dt.timedelta(hours=h), 20 + rhythm + (25 if h >= 300 else 0) + rng.randint(-2, 2)))
        rows.append((2, start + dt.timedelta(hours=h), 20 + rhythm + rng.randint(-2, 2)))
    rows += rows[:50] + [(3, start, 5), (4, start, None)]
    load = spark.createDataFrame(rows, "server_id long, hour_start timestamp_ntz, cpu_percent int")
    got = {(r.server_id, r.segment): r for r in shifts.load_shifts(load).collect()}
    assert set(got) == {(1, 1), (1, 2), (2, 1), (3, 1)}
    assert abs((got[1, 2].first_hour - start).total_seconds() / 3600 - 300) <= 2 and 20 < got[1, 2].shift < 30
    assert got[3, 1].hours == 1 and got[3, 1].shift is None


def test_load_shifts_on_stored_tables(spark, data_root):
    load = spark.read.parquet(os.path.join(data_root, "sf0.001", "server_load.parquet"))
    hours = load.filter("cpu_percent is not null").select("server_id", "hour_start").distinct()
    assert reports.load_shifts(spark, os.path.join(data_root, "sf0.001")).agg(F.sum("hours")).first()[0] == hours.count()


def plain_pairs(cost):
    """Cheapest largest pairing, first in order, by listing all of them."""
    n, m = len(cost), len(cost[0])
    k = min(n, m)
    every = [sorted(zip(r, c)) for r in itertools.combinations(range(n), k) for c in itertools.permutations(range(m), k)]
    return min(every, key=lambda p: (sum(cost[i][j] for i, j in p), p))


def test_pairs_are_the_cheapest_and_first():
    rng = random.Random(3)
    for _ in range(300):
        n, m = rng.randint(1, 4), rng.randint(1, 4)
        cost = [[Fraction(rng.randint(0, 4), rng.randint(1, 3)) for _ in range(m)] for _ in range(n)]
        assert renames.cheapest_pairs(cost) == plain_pairs(cost)


def test_renamed_columns_pair_up(spark):
    def column(side, name, place, kind="int", table="Orders"):
        return (1, "Job", table, side, name, place, kind)
    rows = [column("publisher", "id", 1), column("subscriber", "ID", 1), column("publisher", "customer_no", 2),
            column("publisher", "note", 3, "text"), column("subscriber", "customer_nr", 2), column("subscriber", "remark", 4, "TEXT"),
            column("subscriber", "REMARK", 5, "text"), column("publisher", "only", 1, table="new")]
    catalog = spark.createDataFrame(rows, "server_id long, job_name string, table_name string, side string, "
                                          "column_name string, ordinal int, data_type string")
    got = {(r.job_name, r.table_name, r.new_name): (r.old_name, r.cost) for r in renames.column_renames(catalog).collect()}
    assert set(got) == {("job", "orders", "customer_no"), ("job", "orders", "note")}
    assert got["job", "orders", "customer_no"] == ("customer_nr", pytest.approx(1 / 11))
    assert got["job", "orders", "note"] == ("remark", 1.25)


def test_percentiles_come_from_stored_summaries(spark, data_root, scratch):
    path = os.path.join(data_root, "sf0.01")
    got = jobs.counter_history(spark, path, scratch).collect()
    c = (spark.read.parquet(f"{path}/perf_counters.parquet").filter("counter_kind = 'gauge' and counter_value is not null")
         .dropDuplicates(["sample_id"]).toPandas())
    days = c["ts"].dt.date
    assert {r.from_day for r in got if r.span == "all"} == {days.min()} and {r.to_day for r in got if r.span == "all"} == {days.max()}
    seen = 0
    for r in got:
        inside = c[(c.server_id == r.server_id) & (c.counter_name == r.counter_name) & (days >= r.from_day) & (days <= r.to_day)]
        v = inside.counter_value
        assert (r.samples, r.min_value, r.max_value) == (len(v), v.min(), v.max()) and r.mean_value == pytest.approx(v.mean())
        for q, p in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert (v < p).mean() <= q + 0.01 and (v <= p).mean() >= q - 0.01 and (v == p).any()
        seen += len(v) if r.span == "week" else 0
        assert r.span == "all" or (r.from_day.weekday() == 0 and (r.to_day - r.from_day).days == 6)
    assert seen == len(c)
    # Loading days again replaces their summaries.
    assert sorted(map(str, jobs.counter_history(spark, path, scratch).select("samples", "from_day", "server_id").collect())) == sorted(
        str(r) for r in spark.createDataFrame(got).select("samples", "from_day", "server_id").collect())


def test_a_summary_stays_small(spark):
    samples = spark.range(400_000).selectExpr("id as sample_id", "1L as server_id", "'cpu' as counter_name", "'gauge' as counter_kind",
                                              "timestamp_ntz'2026-12-01' as ts", "hash(id) * 1L as counter_value")
    from fleetlens.operators.metrics import counter_summaries
    assert counter_summaries(samples).select(F.length("sketch")).first()[0] < 2000 * 8
