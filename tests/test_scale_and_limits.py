"""Results that must not depend on the input's size, order or unusual values."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlens.functions.events import statement_shape
from fleetlens.operators import registry
from fleetlens.operators.models import replication_lag_forecast
from fleetlens.plans import jobs, reports


def test_rows_are_numbered_completely_on_larger_input(spark, scratch):
    rows = spark.range(200_000).select(F.col("id").alias("k"), F.repeat(F.lit("x"), 200).alias("payload"))
    registry.number_rows(rows, ["k"]).write.parquet(f"{scratch}/numbered")
    found = spark.read.parquet(f"{scratch}/numbered").agg(
        F.count("*"), F.countDistinct("_pos"), F.min("_pos"), F.max("_pos"), F.count_if(F.col("_pos") != F.col("k") + 1))
    assert tuple(found.first()) == (200_000, 200_000, 1, 200_000, 0)


def test_long_literals_become_one_mark(spark):
    texts = ["select '" + "a" * 200_000 + "' x", "select '" + "''" * 50_000 + "' x", "select 'open"]
    shapes = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(statement_shape("t")).collect()]
    assert shapes == ["select ? x", "select ? x", "select 'open"]


def test_replayed_commands_give_one_table_in_any_order(spark, scratch):
    at = dt.datetime(2026, 12, 1, 10)
    schema = ("command_id long, server_id long, job_name string, article string, "
              "committed_at timestamp_ntz, delivered_at timestamp_ntz")
    early = spark.createDataFrame([(1, 1, "j", "a", at, None)], schema)
    late = spark.createDataFrame([(1, 1, "j", "a", at, at + dt.timedelta(minutes=1))], schema)
    stored = []
    for name, batches in (("x", [early, late, early]), ("y", [late, early]), ("z", [early.unionByName(late)])):
        for b in batches:
            out = jobs.ingest_repl_commands(spark, "", f"{scratch}/{name}", incoming=b)
        stored.append(out.collect())
    assert stored[0] == stored[1] == stored[2] and stored[0][0].delivered_at is not None


def test_no_payload_is_shuffled_for_the_event_summary(spark, data_root):
    plan = reports.event_summary(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    after_first_shuffle = plan[:plan.rindex("Exchange")]
    assert "payload" not in after_first_shuffle and "statement_text" not in after_first_shuffle


def test_a_steady_job_is_not_forecast_late(spark):
    now = dt.datetime(2026, 12, 1, 12)
    made = [(i, 1, "j", "a", now - dt.timedelta(seconds=15 * i),
             None if i < 2 else now - dt.timedelta(seconds=15 * i - 30)) for i in range(2000)]
    c = spark.createDataFrame(made, "command_id long, server_id long, job_name string, article string, "
                                    "committed_at timestamp_ntz, delivered_at timestamp_ntz")
    row = replication_lag_forecast(c, now).first()
    assert not row.will_be_late and row.predicted_lag_s < 120



def test_no_ids_select_the_active_servers(spark, data_root):
    servers = spark.read.parquet(f"{data_root}/sf0.001/servers.parquet")
    assert registry.select_targets(servers, []).count() == servers.filter("is_active").count()
