"""Each server's risk of an incident in the coming week, learned from past tickets.

History is cut into weeks that end at the moment of scoring.  What a server's
last weeks looked like is compared with whether it had an incident in the week
after.  A row of features holds only what had been received by then.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.common import micros_between, ts_lit
from fleetlens.session import shared_dir

SIGNALS = {"incidents": None, "errors": "error_raised", "blocked": "blocked_report", "deadlocks": "deadlock_report",
           "attentions": "attention"}
LONG_WEEKS = 8
# Older weeks are needed as history before the first row that can be learned from.
LEAST_HISTORY = 4
FEATURES = [f"{s}_{span}" for s in SIGNALS for span in ("week", "long")] + ["quiet_weeks"]


def weekly_signals(incidents: DataFrame, parsed: DataFrame, as_of) -> DataFrame:
    """Incidents and notable events per server and week: server_id, week (0 ends at ``as_of``), one column per signal."""
    end = ts_lit(as_of)
    week = F.floor((micros_between("at", end) - 1) / F.lit(7 * 86_400_000_000)).cast("int").alias("week")
    tickets = incidents.dropDuplicates(["incident_id"]).select("server_id", F.col("opened_at").alias("at"), F.lit(None).cast("string").alias("event_name"))
    # An event counts from when it was received: a late one was not known before.
    events = parsed.filter(~F.col("is_malformed") & F.col("event_name").isin([e for e in SIGNALS.values() if e])).select(
        "server_id", F.col("received_at").alias("at"), "event_name")
    return (tickets.unionByName(events).filter(F.col("at") < end).groupBy("server_id", week)
            .agg(*[F.count_if(F.col("event_name").eqNullSafe(F.lit(e))).alias(s) for s, e in SIGNALS.items()]))


def risk_examples(servers: DataFrame, weekly: DataFrame) -> DataFrame:
    """One row per server and end of week: features, and ``had_incident`` for the week after (NULL for the last)."""
    weeks = weekly.agg(F.max("week")).first()[0] or 0
    grid = servers.select("server_id").distinct().withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(weeks))))
    filled = grid.join(weekly, ["server_id", "week"], "left").fillna(0, list(SIGNALS))
    past = Window.partitionBy("server_id").orderBy(F.desc("week"))
    long = past.rowsBetween(1 - LONG_WEEKS, Window.currentRow)
    last_bad = F.min(F.when(F.col("incidents") > 0, F.col("week"))).over(past.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return filled.select(
        "server_id", "week", (F.lead("incidents").over(past) > 0).cast("double").alias("had_incident"),
        *[F.log1p(s).alias(f"{s}_week") for s in SIGNALS], *[F.log1p(F.avg(s).over(long)).alias(f"{s}_long") for s in SIGNALS],
        F.coalesce(last_bad - F.col("week"), F.lit(weeks + 1)).cast("double").alias("quiet_weeks"),
        (F.lit(weeks) - F.col("week") + 1).alias("history"))


def learn_risk(examples: DataFrame, until_week: int) -> PipelineModel | None:
    """Fit on the weeks before ``until_week`` (weeks count backwards); None if none of them saw an incident."""
    known = examples.filter((F.col("week") > until_week) & (F.col("history") >= LEAST_HISTORY) & F.col("had_incident").isNotNull())
    if known.filter("had_incident = 1").isEmpty():
        return None
    model = LogisticRegression(labelCol="had_incident", regParam=0.01, maxIter=50)
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    return PipelineModel([assemble, model.fit(assemble.transform(known))])


def with_risk(examples: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Adds ``risk``, the probability of an incident in the week after; NULL without a model."""
    if model is None:
        return examples.withColumn("risk", F.lit(None).cast("double"))
    return model.transform(examples).withColumn("risk", vector_to_array("probability")[1]).select(*examples.columns, "risk")


def server_risk_score(servers: DataFrame, incidents: DataFrame, parsed: DataFrame, as_of) -> DataFrame:
    """Risk of every given server for the week after ``as_of``, highest first by ``rank``, with what it rests on."""
    shared_dir(servers.sparkSession)
    examples = risk_examples(servers, weekly_signals(incidents, parsed, as_of)).checkpoint()
    now = with_risk(examples.filter("week = 0"), learn_risk(examples, 0))
    back = [F.round(F.expm1(f"{s}_week")).cast("long").alias(f"{s}_last_week") for s in SIGNALS]
    # One row per server.
    return now.select("server_id", F.round("risk", 6).alias("risk"), F.rank().over(Window.orderBy(F.desc_nulls_last("risk"))).alias("rank"),
                      *back, F.col("quiet_weeks").cast("int").alias("weeks_since_incident"))


def risk_backtest(servers: DataFrame, incidents: DataFrame, parsed: DataFrame, as_of, test_weeks: int = 2) -> DataFrame:
    """How well the last ``test_weeks`` weeks were foretold by a model that learned from earlier weeks only.

    Compared with naming the servers that had an incident the week before.  The
    model names as many servers each week, those at the highest risk.  Returns
    method, alerts, hits, incidents (servers with one), precision and recall.
    """
    shared_dir(servers.sparkSession)
    examples = risk_examples(servers, weekly_signals(incidents, parsed, as_of)).checkpoint()
    # The last week to learn from ended before the first one tested began.
    scored = with_risk(examples.filter(F.col("week").between(1, test_weeks)), learn_risk(examples, test_weeks))
    again = F.col("incidents_week") > 0
    each = Window.partitionBy("week")
    named = scored.withColumn("n", F.count_if(again).over(each)).withColumn(
        "place", F.row_number().over(each.orderBy(F.desc("risk"), "server_id")))
    methods = F.array(F.struct(F.lit("learned").alias("method"), (F.col("place") <= F.col("n")).alias("alert")),
                      F.struct(F.lit("same as last week").alias("method"), again.alias("alert")))
    hit = F.col("m.alert") & (F.col("had_incident") == 1)
    return (named.select("had_incident", F.explode(methods).alias("m")).groupBy("m.method")
            .agg(F.count_if("m.alert").alias("alerts"), F.count_if(hit).alias("hits"), F.count_if(F.col("had_incident") == 1).alias("incidents"))
            .withColumns({"precision": F.try_divide("hits", "alerts"), "recall": F.try_divide("hits", "incidents")}))
