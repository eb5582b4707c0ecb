"""Remote collection without a reachable database: each link fails or answers on
its own, failed links are retried, nothing partly read is stored, and no secret leaks."""

import datetime as dt
import os

import pyarrow as pa
import pytest
from pyspark.sql import types as T

from fleetlens.operators.collect import collect_fleet
from fleetlens.plans import collection
from fleetlens.sources.fleet import TASKS_PER_CORE, query_reader
from fleetlens.sources.remote import RemoteReadError, scan_remote

# Made-up login; no database is ever reached with it.
SECRET = "made-up-password-for-test"
WHEN = dt.datetime(2027, 1, 1)
COLUMNS = T.StructType([T.StructField("name", T.StringType()), T.StructField("size", T.LongType())])


def test_scan_remote_failure_names_link_but_not_password(spark):
    with pytest.raises(RemoteReadError) as err:
        scan_remote(spark, {"link_name": "srv-a"}, "SELECT 1 AS x FROM t", lambda name: ("monitor", SECRET),
                    lambda link: f"jdbc:unreachable-test://{link['link_name']}")
    assert "srv-a" in str(err.value) and SECRET not in str(err.value)


def links(spark, n):
    return spark.createDataFrame([(i, f"srv-{i}") for i in range(n)], "server_id long, link_name string")


def test_the_number_of_jobs_does_not_grow_with_the_fleet(spark, scratch):
    jobs = []
    for n in (3, 40):
        spark.sparkContext.setJobGroup(f"fleet-{n}", "collect")
        rows, status = collect_fleet(spark, links(spark, n), lambda link: [{"name": link["link_name"]}],
                                     f"{scratch}/{n}", WHEN, COLUMNS)
        assert rows.count() == status.filter("ok and row_count = 1").count() == n
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"fleet-{n}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1] > 0


def test_a_large_fleet_shares_a_bounded_number_of_tasks(spark, scratch):
    spark.sparkContext.setJobGroup("large-fleet", "collect")
    _, status = collect_fleet(spark, links(spark, 2000), lambda link: [], f"{scratch}/large", WHEN, COLUMNS)
    assert status.filter("ok").count() == 2000
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("large-fleet") for s in tracker.getJobInfo(j).stageIds]
    assert max(s.numTasks for s in stages if s) <= TASKS_PER_CORE * spark.sparkContext.defaultParallelism


def test_failed_links_leave_no_rows_and_are_retried(spark, scratch):
    def read(broken):
        def rows(link):
            yield {"name": "first", "size": 1, "more": "ignored"}
            if link["server_id"] == broken:
                raise ConnectionError(f"made up: login failed with {SECRET}")
            yield {"name": "second", "size": "not a number" if link["server_id"] == broken + 1 else 2}
        return rows
    rows, status = collect_fleet(spark, links(spark, 5), read(1), f"{scratch}/s", WHEN, COLUMNS)
    assert {r.server_id: (r.ok, r.row_count) for r in status.collect()} == {
        0: (True, 2), 1: (False, None), 2: (False, None), 3: (True, 2), 4: (True, 2)}
    assert SECRET not in str(status.collect())
    assert sorted((r.server_id, r.name, r.size) for r in rows.collect()) == [
        (i, n, s) for i in (0, 3, 4) for n, s in (("first", 1), ("second", 2))]
    # Only the two failed links are read again, and all others keep their rows.
    rows, status = collect_fleet(spark, links(spark, 5), lambda link: [{"name": "again"}], f"{scratch}/s", WHEN, COLUMNS)
    assert status.filter("ok").count() == 5 and rows.count() == 8
    assert {r.server_id for r in rows.filter("name = 'again'").collect()} == {1, 2}


def test_a_read_may_return_arrow_batches(spark, scratch):
    def read(link):                                         # made up: the third server has a size that is no number
        size = pa.array(["large"]) if link["server_id"] == 2 else pa.array([link["server_id"]], pa.int32())
        yield pa.record_batch({"size": size, "more": pa.array(["ignored"])})
        yield pa.record_batch({"name": pa.array(["b", None]), "size": pa.array([7, 8])})
    rows, status = collect_fleet(spark, links(spark, 3), read, f"{scratch}/arrow", WHEN, COLUMNS)
    assert {r.server_id: (r.ok, r.row_count) for r in status.collect()} == {0: (True, 3), 1: (True, 3), 2: (False, None)}
    assert sorted((r.server_id, r.size, r.name, r.link_name, r.collected_at) for r in rows.collect()) == [
        (i, s, n, f"srv-{i}", WHEN) for i in (0, 1) for s, n in ((i, None), (7, "b"), (8, None))]


def test_links_with_like_names_keep_rows_of_their_own(spark, scratch):
    names = ["h.Sales DB", "h.Sales_DB", "h.sales-db"]
    like = spark.createDataFrame(list(enumerate(names)), "server_id long, link_name string")
    rows, _ = collect_fleet(spark, like, lambda link: [{"name": link["link_name"]}], f"{scratch}/like", WHEN, COLUMNS)
    assert sorted((r.link_name, r.name) for r in rows.collect()) == sorted(zip(names, names))


def test_no_links(spark, scratch):
    rows, status = collect_fleet(spark, links(spark, 0), lambda link: [], f"{scratch}/none", WHEN, COLUMNS)
    assert rows.count() == status.count() == 0 and rows.columns == ["name", "size", "server_id", "link_name", "collected_at"]


def test_queries_run_through_a_connection_and_close_it():
    log = []

    class Connection:                                       # made up: answers one query
        description = [("NAME",), ("Size",)]
        cursor, close = lambda self: self, lambda self: log.append("closed")

        def execute(self, query):
            self.rows = [[("a", 1), ("b", 2)], []]
            log.append(query)

        def fetchmany(self, n):
            return self.rows.pop(0)
    got = list(query_reader(lambda link: Connection(), "SELECT name, size FROM t")({"link_name": "srv"}))
    assert got == [{"name": "a", "size": 1}, {"name": "b", "size": 2}] and log == ["SELECT name, size FROM t", "closed"]


def test_one_unreachable_server_leaves_the_others_rows(spark, data_root, scratch):
    path = os.path.join(data_root, "sf0.001")
    snapshots = spark.read.parquet(f"{path}/database_snapshots.parquet").dropDuplicates()
    held = {}
    for r in snapshots.collect():
        held.setdefault(r.server_id, []).append(r.asDict())
    servers = collection.server_links(spark, path).select("server_id", "link_name").collect()
    down = servers[0].link_name

    def read(link):
        if link["link_name"] == down:
            raise ConnectionError("made up: login monitor refused")
        return held.get(link["server_id"], [])
    store = os.path.join(scratch, "store")
    status = {r.link_name: r for r in collection.link_and_load_servers(spark, path, store, read, WHEN).collect()}
    assert len(status) == len(servers)
    assert [n for n, r in status.items() if not r.ok] == [down] and status[down].error == "ConnectionError"
    want = snapshots.filter(snapshots.server_id.isin([r.server_id for r in servers if r.link_name != down]))
    history = spark.read.parquet(f"{store}/inventory_history")
    assert history.select(want.columns).exceptAll(want).isEmpty()
    n = history.count()
    assert n == want.dropDuplicates(["server_id", "database_name", "snapshot_at"]).count() > 0
    assert spark.read.parquet(f"{store}/link_actions").count() > 0
    assert spark.read.parquet(f"{store}/option_audit").count() > 0
    # A second run with the same stamp stores nothing twice.
    collection.link_and_load_servers(spark, path, store, read, WHEN)
    assert spark.read.parquet(f"{store}/inventory_history").count() == n
    assert collection.current_inventory(spark, store).select("server_id").distinct().count() > 0
