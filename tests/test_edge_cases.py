"""Hand-written cases with expected values, on rows the tests build."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.events import is_malformed, parse_payload, with_parsed
from fleetlens.functions.common import exact_percentiles, previous_rows_stats, previous_values
from fleetlens.operators import events as ev
from fleetlens.operators import links as lk
from fleetlens.operators import metrics as mt
from fleetlens.operators import registry as rg
from fleetlens.plans import jobs

T0 = dt.datetime(2026, 12, 1, 0, 0, 0)


def ts(minutes=0, seconds=0):
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds)


def servers_df(spark, rows):
    return spark.createDataFrame(rows, schemas.SERVERS)


def test_ids_start_at_one_on_empty_table(spark):
    empty = spark.createDataFrame([], schemas.PURPOSES)
    new = spark.createDataFrame([("Prod",), ("QA",)], "purpose_name string")
    out = rg.append_with_ids(empty, new, "purpose_id", ["purpose_name"])
    assert sorted(r.purpose_id for r in out.collect()) == [1, 2]


def test_ids_continue_after_restored_gaps(spark):
    restored = spark.createDataFrame([(1, "a"), (2, "b"), (14, "c")], schemas.PURPOSES)
    new = spark.createDataFrame([("d",)], "purpose_name string")
    out = rg.append_with_ids(restored, new, "purpose_id", ["purpose_name"])
    assert [r.purpose_id for r in out.collect()] == [15]


def test_rows_that_bring_an_id_are_refused(spark):
    existing = spark.createDataFrame([(1, "a")], schemas.PURPOSES)
    with pytest.raises(ValueError):
        rg.append_with_ids(existing, existing, "purpose_id", ["purpose_name"])


def test_numbering_does_not_depend_on_partitioning(spark):
    rows = spark.createDataFrame([(i, f"n{i % 17}") for i in range(500)], "k int, name string")
    a = rg.number_rows(rows.repartition(1), ["name", "k"], "pos")
    b = rg.number_rows(rows.repartition(13), ["name", "k"], "pos")
    assert sorted(a.collect()) == sorted(b.collect())
    assert sorted(r.pos for r in a.collect()) == list(range(1, 501))


def test_restore_refuses_existing_ids_before_writing(spark, scratch):
    snap = {"purposes": spark.createDataFrame([(1, "a"), (2, "b")], schemas.PURPOSES),
            "environments": spark.createDataFrame([(1, "x")], schemas.ENVIRONMENTS),
            "servers": spark.createDataFrame([], schemas.SERVERS)}
    jobs.restore_registry(spark, snap, scratch)
    env_before = spark.read.parquet(f"{scratch}/environments").count()
    with pytest.raises(rg.IdClash):
        jobs.restore_registry(spark, snap, scratch)
    assert spark.read.parquet(f"{scratch}/environments").count() == env_before


def test_compare_counts_repeats(spark):
    base = [(1, 1, 1, "a", True, "u", None, T0)]
    before = servers_df(spark, base)
    after = servers_df(spark, base + base)
    out = rg.compare_tables(before, after).collect()
    assert [r.side for r in out] == ["only_after"]
    assert rg.compare_tables(before, before).count() == 0


def test_audit_reports_case_and_space_duplicates(spark):
    purposes = spark.createDataFrame([(1, "Demo"), (2, "demo"), (3, "demo "), (4, "Prod")], schemas.PURPOSES)
    envs = spark.createDataFrame([(1, "East")], schemas.ENVIRONMENTS)
    servers = servers_df(spark, [
        (1, 1, 1, "", True, "?", None, T0),          # blank name and placeholder user
        (2, 99, 1, "h.example.test", True, "u", None, T0),  # orphan environment
        (3, 1, 1, " h.example.test", True, "u", None, T0),  # leading space: not a duplicate
        (4, 1, 1, "H.EXAMPLE.TEST ", True, "u", None, T0),
    ])
    got = {(r.table_name, r.row_id, r.issue) for r in rg.audit_registry(servers, envs, purposes).collect()}
    assert ("purposes", 1, "duplicate_name") in got and ("purposes", 3, "duplicate_name") in got
    assert ("purposes", 4, "duplicate_name") not in got
    assert {("servers", 1, "blank_name"), ("servers", 1, "placeholder_user"),
            ("servers", 2, "orphan_environment"), ("servers", 2, "duplicate_name"),
            ("servers", 4, "duplicate_name")} <= got
    assert ("servers", 1, "duplicate_name") not in got and ("servers", 3, "duplicate_name") not in got


def test_endpoints_ports_and_platforms(spark):
    servers = servers_df(spark, [
        (1, 1, 1, "Host.example.test", True, "u", None, T0),
        (2, 1, 1, "host.example.test,3342", True, "u", None, T0),
        (3, 1, 1, "host.example.test,abc", True, "u", None, T0),
        (4, 1, 1, "db1.cloud.example.test", True, "u", None, T0),
        (5, 1, 1, "mi.pool.cloud.example.test,3342", True, "u", None, T0),
        (6, 1, 1, "  ", True, "u", None, T0),
        (7, 1, 1, "x.cloud.example.test", True, "u", "standalone", T0),
    ])
    got = {r.server_id: (r.host, r.port, r.platform, r.is_valid)
           for r in lk.parse_endpoints(servers).collect()}
    assert got[1] == ("host.example.test", 1433, "standalone", True)
    assert got[2][1] == 3342 and got[3][1] is None and got[3][3] is False
    assert got[4][2] == "cloud_database" and got[5][2] == "managed_instance"
    assert got[6][2] is None and got[6][3] is False
    assert got[7][2] == "standalone"


def test_option_set_to_null_last_is_null(spark):
    log = spark.createDataFrame([(1, "L1", "Query Timeout", "30", T0), (2, "l1 ", "query timeout", None, ts(1))],
                                schemas.LINK_OPTIONS)
    links = spark.createDataFrame([("L1", "p", "L1", None, "u", T0)], schemas.LINKS)
    audit = {r.option_name: (r.actual, r.status) for r in lk.audit_link_options(links, log).collect()}
    assert audit["query timeout"] == (None, "differs")
    assert audit["collation name"] == (None, "missing")
    assert len(audit) == 13


def test_append_twice_adds_nothing(spark, scratch):
    rows = [(1, 1, "db", "D", T0, ts(5), 10, None, False, "disk"),
            (2, 1, "db", "L", ts(10), ts(11), 5, None, False, "disk")]
    batch = spark.createDataFrame(rows + rows, schemas.BACKUPS)
    first = jobs.append_history(spark, f"{scratch}/h", batch)
    assert first.count() == 2
    assert jobs.append_history(spark, f"{scratch}/h", batch).count() == 0


def test_conflicting_batch_rows_stop_the_load(spark, scratch):
    rows = [(1, 1, "db", "D", T0, ts(5), 10, None, False, "disk"),
            (1, 1, "db", "D", T0, ts(5), 11, None, False, "disk")]
    with pytest.raises(jobs.ConflictingRows):
        jobs.append_history(spark, f"{scratch}/h", spark.createDataFrame(rows, schemas.BACKUPS))
    assert not __import__("os").path.exists(f"{scratch}/h")


def test_loaded_server_with_no_rows_ends_empty(spark, scratch):
    from fleetlens import sinks
    cur = spark.createDataFrame([(T0, 1, "a", 1, "ONLINE", "FULL", 150), (T0, 2, "b", 1, "ONLINE", "FULL", 150)],
                                schemas.DATABASE_SNAPSHOTS)
    sinks.write_new_version(spark, cur, f"{scratch}/cur")
    fresh = spark.createDataFrame([], schemas.DATABASE_SNAPSHOTS)
    loaded = spark.createDataFrame([(1,)], "server_id long")
    out = jobs.refresh_servers(spark, f"{scratch}/cur", fresh, loaded)
    assert [r.server_id for r in out.collect()] == [2]


def test_malformed_and_repeated_fields(spark):
    # Payloads made up for the test: one truncated, one repeating a field.
    rows = [(1, 1, "s", T0, ts(1), '<event name="attention" ti'),
            (2, 1, "s", T0, ts(1), '<event name="rpc_done"><data name="duration_us"><value>7</value></data>'
                                   '<data name="duration_us"><value>9</value></data>'
                                   '<data name="database_name"><value> A &amp; B </value></data></event>'),
            (2, 1, "s", T0, ts(9), '<event name="rpc_done"></event>')]
    x = spark.createDataFrame(rows, schemas.XEVENTS)
    got = {r.event_id: r for r in ev.parse_events(x).collect()}
    assert got[1].is_malformed and got[1].event_name is None
    assert got[2].duration_us == 7 and got[2].database_name == " A & B " and got[2].received_at == ts(1)


def test_statement_shapes(spark):
    df = spark.createDataFrame([("SELECT  *\nFROM t1 WHERE a = N'x''y' AND b=42",)], "t string")
    shape = df.select(ev.statement_shape(F.col("t")).alias("s")).first().s
    assert shape == "select * from t1 where a = ? and b=?"


def test_counter_rate_edges(spark):
    rows = [(1, 1, "c", "cumulative", ts(0), 100), (2, 1, "c", "cumulative", ts(1), 160),
            (3, 1, "c", "cumulative", ts(1), 170), (4, 1, "c", "cumulative", ts(2), 5),
            (4, 1, "c", "cumulative", ts(2), 5)]
    out = {r.sample_id: r for r in mt.counter_rates(spark.createDataFrame(rows, schemas.PERF_COUNTERS)).collect()}
    assert out[1].rate is None and out[1].delta is None
    assert out[2].rate == pytest.approx(1.0)
    assert out[3].elapsed_us == 0 and out[3].rate is None
    assert out[4].is_reset and out[4].rate is None
    assert len(out) == 4


def test_previous_values_match_a_plain_lag_across_days(spark):
    from pyspark.sql import Window
    rows = [(k % 3, T0 + dt.timedelta(hours=7 * i + k), i * 10 + k) for i in range(40) for k in range(3)]
    df = spark.createDataFrame(rows, "key int, t timestamp_ntz, v long")
    got = previous_values(df, ["key"], ["t"], F.to_date("t"), ["v"]).select("key", "t", "prev_v")
    w = Window.partitionBy("key").orderBy("t")
    want = df.select("key", "t", F.lag("v").over(w).alias("prev_v"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_previous_rows_stats_match_a_brute_force_window(spark):
    import math
    import random
    import statistics
    rnd = random.Random(7)
    rows = []
    # Key 0 spans many blocks, key 1 has long constant runs and huge values,
    # key 2 has a single row.
    for i in range(230):
        rows.append((0, T0 + dt.timedelta(minutes=37 * i), i, rnd.randint(-50, 50)))
    for i in range(90):
        rows.append((1, T0 + dt.timedelta(minutes=11 * i), 1000 + i, 10 ** 15 + (0 if i < 40 or i > 60 else i)))
    rows.append((2, T0, 5000, 3))
    df = spark.createDataFrame(rows, "key int, t timestamp_ntz, sid long, v long")
    size = 25
    got = {r.sid: r for r in previous_rows_stats(df, ["key"], ["t", "sid"], F.to_date("t"), "v", size).collect()}
    assert len(got) == len(rows)
    for key in (0, 1, 2):
        series = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        for i, r in enumerate(series):
            prev = [x[3] for x in series[max(0, i - size):i]]
            g = got[r[2]]
            assert g._prev_n == len(prev)
            if not prev:
                assert g._prev_mean is None and g._prev_std is None
                continue
            mean = sum(prev) / len(prev)
            std = statistics.pstdev(prev)
            assert math.isclose(g._prev_mean, mean, rel_tol=1e-12, abs_tol=1e-9)
            if len(set(prev)) == 1:
                assert g._prev_std == 0.0
            else:
                assert math.isclose(g._prev_std, std, rel_tol=1e-6, abs_tol=1e-6)


def test_exact_percentiles_match_spark_percentile(spark):
    import math
    import random
    rnd = random.Random(11)
    rows = [(0, rnd.randint(-5000, 5000)) for _ in range(3000)]          # hot key over many chunks
    rows += [(1, v) for v in (7, 7, 7, 7)]                                # one repeated value
    rows += [(2, 42), (2, None)]                                          # one value and a NULL
    rows += [(3, rnd.choice([10, 20, 20, 1000])) for _ in range(101)]     # heavy repeats
    df = spark.createDataFrame(rows, "key int, v long")
    probs = {"p0": 0.0, "p50": 0.5, "p95": 0.95, "p99": 0.99, "p100": 1.0}
    got = {r.key: r for r in exact_percentiles(df, ["key"], "v", probs, chunk_width=64, count_col="n").collect()}
    want = {r.key: r for r in df.groupBy("key").agg(
        F.count("v").alias("n"), *[F.percentile("v", p).alias(n) for n, p in probs.items()]).collect()}
    assert set(got) == set(want) == {0, 1, 2, 3}
    for k in want:
        assert got[k].n == want[k].n
        for n in probs:
            assert math.isclose(got[k][n], want[k][n], rel_tol=1e-12, abs_tol=1e-9), (k, n)


def test_a_huge_value_leaves_no_trace_in_later_baselines(spark):
    size = 20
    values = [5_000_000_000] + [10 + i % 3 for i in range(60)]
    rows = [(1, T0 + dt.timedelta(minutes=i), i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "key int, t timestamp_ntz, sid long, v long")
    got = {r.sid: r for r in previous_rows_stats(df, ["key"], ["t", "sid"], F.to_date("t"), "v", size).collect()}
    for i in range(size + 1, len(values)):
        prev = values[i - size:i]
        mean = sum(prev) / size
        std = (sum((x - mean) ** 2 for x in prev) / size) ** 0.5
        assert abs(got[i]._prev_mean - mean) < 1e-9 and abs(got[i]._prev_std - std) < 1e-9


def test_only_one_event_element_is_well_formed(spark):
    # Made-up payloads, some of them broken on purpose.
    good = ["<event name='a'/>", "<?xml version='1.0'?><!-- c --><event name='a'></event> <!-- </event> x -->",
            "<event name='a'><action name='statement_text'><value><![CDATA[</event> x]]></value></action></event>",
            "<event name='a'><data name='n'><value>1</value></data><event name='b'></event></event>",
            "<event name='a'><event name='b'/><eventful/></event >\n", '<event name="a"></event>',
            "<event name='a'><event><event x='>'></event></event><event/></event>"]
    bad = ["<event name='a'></event>garbage", "<event name='a'><event></event></event><event></event>",
           '<event name="a"/>text</event>', '<event name="a"></event ><b></event>', "<event name='a'></event><b/>", "<event name='a'/><event name='b'/>", "<event name='a'/> x",
           "<event name='a'></event><event name='b'></event>", "<other/>", "", "<event name='a'>", None]
    df = spark.createDataFrame(list(enumerate(good + bad)), "i int, payload string")
    parsed = with_parsed(df, parse_payload("payload")).withColumn("bad", is_malformed(F.col("_p"), F.col("payload")))
    assert [r.bad for r in parsed.orderBy("i").collect()] == [False] * len(good) + [True] * len(bad)
