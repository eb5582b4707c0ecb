"""Read-only reports: registry, links, backups, inventory, events, metrics,
replication and fleet-wide views.

Each function reads the tables it needs from ``data_dir`` and composes the
operators; the parameters default to the reporting period of the current
collection (the quarter ending 2027-01-01).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.common import ts_lit
from fleetlens.operators import backups as bk
from fleetlens.operators import blocking as bl
from fleetlens.operators import events as ev
from fleetlens.operators import fleet as fl
from fleetlens.operators import incidents as ic
from fleetlens.operators import inventory as inv
from fleetlens.operators import links as lk
from fleetlens.operators import metrics as mt
from fleetlens.operators import models as md
from fleetlens.operators import registry as rg
from fleetlens.operators import renames as rn
from fleetlens.operators import replication as rp
from fleetlens.operators import risk as rk
from fleetlens.operators import shifts as sh
from fleetlens.session import shared_dir
from fleetlens.sources.tables import read_table, scan_table

AS_OF = "2027-01-01 00:00:00"
MAX_BACKUP_AGE_S = 604800
MAX_REPLICATION_LAG_S = 3600


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


# ---------------------------------------------------------------- registry

def scan_registry_table(spark: SparkSession, data_dir: str, table: str = "servers",
                        columns: list[str] | None = ("server_id", "server_name", "is_active")) -> DataFrame:
    """Print-style scan of a registry table with an optional column list."""
    return scan_table(spark, data_dir, table, list(columns) if columns else None)


def describe_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rg.describe_servers(_t(spark, data_dir, "servers"), _t(spark, data_dir, "environments"),
                               _t(spark, data_dir, "purposes"))


def select_targets(spark: SparkSession, data_dir: str, server_ids: list[int] | None = None) -> DataFrame:
    return rg.select_targets(_t(spark, data_dir, "servers"), server_ids).select(
        "server_id", "server_name", "remote_user")


def audit_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return rg.audit_registry(_t(spark, data_dir, "servers"), _t(spark, data_dir, "environments"),
                             _t(spark, data_dir, "purposes"))


# ------------------------------------------------------------------- links

def parse_endpoints(spark: SparkSession, data_dir: str, cloud_suffix: str = lk.CLOUD_SUFFIX,
                    default_port: int = lk.DEFAULT_PORT) -> DataFrame:
    return lk.parse_endpoints(_t(spark, data_dir, "servers"), cloud_suffix, default_port).select(
        "server_id", "host", "port", "platform", "is_valid")


def plan_links(spark: SparkSession, data_dir: str, cloud_suffix: str = lk.CLOUD_SUFFIX,
               default_port: int = lk.DEFAULT_PORT) -> DataFrame:
    endpoints = lk.parse_endpoints(_t(spark, data_dir, "servers"), cloud_suffix, default_port)
    latest = inv.inventory_databases(_t(spark, data_dir, "database_snapshots"))
    return lk.plan_links(endpoints, latest)


def reconcile_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.reconcile_links(plan_links(spark, data_dir), _t(spark, data_dir, "links"))


def audit_link_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.audit_link_options(_t(spark, data_dir, "links"), _t(spark, data_dir, "link_options"))


def effective_link_options_as_of(spark: SparkSession, data_dir: str,
                                 as_of: str = "2026-11-15 00:00:00") -> DataFrame:
    return lk.effective_options(_t(spark, data_dir, "link_options"), as_of)


def link_option_drift_by_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    return lk.link_option_drift_by_environment(audit_link_options(spark, data_dir),
                                               describe_servers(spark, data_dir))


# ----------------------------------------------------------------- backups

def _inventory(spark, data_dir):
    return inv.inventory_databases(_t(spark, data_dir, "database_snapshots"))


def backup_status(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                  max_age_s: int = MAX_BACKUP_AGE_S) -> DataFrame:
    return bk.backup_status(_inventory(spark, data_dir), _t(spark, data_dir, "backups"), as_of, max_age_s)


def backup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.backup_history(_t(spark, data_dir, "backups"))


def unprotected_databases_by_environment(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                                         max_age_s: int = MAX_BACKUP_AGE_S) -> DataFrame:
    """Databases on active servers by environment, purpose and backup status."""
    servers = rg.select_targets(describe_servers(spark, data_dir))
    status = backup_status(spark, data_dir, as_of, max_age_s)
    return (status.join(servers.select("server_id", "environment_name", "purpose_name"), "server_id")
            .groupBy("environment_name", "purpose_name", "status")
            .agg(F.count(F.lit(1)).alias("database_count")))


def log_backup_gaps(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    latest = inv.latest_run(_t(spark, data_dir, "database_snapshots"))
    full = latest.filter(F.col("recovery_model") == "FULL").select("server_id", "database_name").distinct()
    return bk.log_backup_gaps(full, _t(spark, data_dir, "backups"), as_of)


def restore_chain(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return bk.restore_chain(_t(spark, data_dir, "backups"), as_of)


def backup_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.backup_volume_daily(_t(spark, data_dir, "backups"))


def backup_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.backup_duration_outliers(bk.backup_durations(_t(spark, data_dir, "backups")))


def backup_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.backup_concurrency(_t(spark, data_dir, "backups"))


# --------------------------------------------------------------- inventory

def inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.inventory_summary(describe_servers(spark, data_dir), _t(spark, data_dir, "database_snapshots"))


def inventory_changes(spark: SparkSession, data_dir: str,
                      before: tuple[str, str] = ("2026-12-17 00:00:00", "2026-12-18 00:00:00"),
                      after: tuple[str, str] = ("2026-12-24 00:00:00", "2026-12-25 00:00:00")) -> DataFrame:
    """Databases added, removed or resized between the runs inside two time ranges."""
    s = _t(spark, data_dir, "database_snapshots")

    def run(bounds):
        return s.filter((F.col("snapshot_at") >= ts_lit(bounds[0])) & (F.col("snapshot_at") < ts_lit(bounds[1])))
    return inv.inventory_changes(run(before), run(after))


def database_state_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.database_state_alerts(_t(spark, data_dir, "database_snapshots"))


def database_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv.database_growth(_t(spark, data_dir, "database_snapshots"))


def capacity_forecast(spark: SparkSession, data_dir: str, horizon_days: float = 90.0) -> DataFrame:
    return inv.capacity_forecast(_t(spark, data_dir, "database_snapshots"), horizon_days)


def missed_inventory_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    active = rg.select_targets(_t(spark, data_dir, "servers"))
    return inv.missed_inventory_runs(active, _t(spark, data_dir, "database_snapshots"))


# ------------------------------------------------------------------ events

PARSED_EVENT_COLUMNS = ["event_id", "server_id", "ts", "received_at", "event_name", "duration_us", "cpu_us",
                        "logical_reads", "error_number", "severity", "blocked_spid", "blocking_spid",
                        "database_name", "message", "wait_resource", "statement_text", "is_malformed"]


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.parse_events(_t(spark, data_dir, "xevents")).select(*PARSED_EVENT_COLUMNS)


def event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = ev.parse_events(_t(spark, data_dir, "xevents"), {"duration_us": "bigint"},
                             columns=["ts", "server_id", "event_name", "duration_us", "is_malformed"])
    return ev.event_summary(parsed)


def top_event_sources(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ev.top_event_sources(event_summary(spark, data_dir), k)


def _statements(spark, data_dir):
    return ev.statements(parse_events(spark, data_dir))


def top_statements(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return ev.top_statements(_statements(spark, data_dir), k)


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.error_summary(parse_events(spark, data_dir))


def blocking_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.blocking_chains(parse_events(spark, data_dir))


def blocking_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = {"duration_us": "bigint", "blocked_spid": "int", "blocking_spid": "int"}
    return bl.blocking_roots(ev.parse_events(_t(spark, data_dir, "xevents"), fields,
                                             columns=["server_id", "ts", "event_name", *fields, "is_malformed"]))


def deadlock_victims(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.deadlock_victims(_t(spark, data_dir, "xevents"))


def event_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.event_delivery_lag(_t(spark, data_dir, "xevents"))


def approx_distinct_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.approx_distinct_statements(_statements(spark, data_dir))


def statement_regressions(spark: SparkSession, data_dir: str,
                          recent_start: str = "2026-12-25 00:00:00", recent_end: str = AS_OF,
                          baseline_start: str = "2026-11-27 00:00:00") -> DataFrame:
    return ev.statement_regressions(_statements(spark, data_dir), recent_start, recent_end, baseline_start)


# ----------------------------------------------------------------- metrics

def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.counter_rates(_t(spark, data_dir, "perf_counters"))


def metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.metric_rollup(mt.gauges(_t(spark, data_dir, "perf_counters")), "15 minutes", exact=True)


def metric_rollup_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.metric_rollup(mt.gauges(_t(spark, data_dir, "perf_counters")), "1 hour", exact=False)


def server_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.server_restarts(counter_rates(spark, data_dir))


def sampling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.sampling_gaps(_t(spark, data_dir, "perf_counters"))


def hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.hourly_load_profile(counter_rates(spark, data_dir), _t(spark, data_dir, "perf_counters"))


def cpu_rate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.cpu_rate_correlation(counter_rates(spark, data_dir), _t(spark, data_dir, "perf_counters"))


def metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.metric_anomalies(mt.gauges(_t(spark, data_dir, "perf_counters")))


def load_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sh.load_shifts(_t(spark, data_dir, "server_load"))


# ------------------------------------------------------------- replication

def replication_lag(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                    max_lag_s: float = MAX_REPLICATION_LAG_S) -> DataFrame:
    return rp.replication_lag(_t(spark, data_dir, "repl_commands"), as_of, max_lag_s)


def replication_latency_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.replication_latency_hourly(_t(spark, data_dir, "repl_commands"))


def stalled_replication_jobs(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return rp.stalled_replication_jobs(_t(spark, data_dir, "repl_commands"), as_of)


def article_hot_spots(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return rp.article_hot_spots(_t(spark, data_dir, "repl_commands"), k)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.schema_drift(_t(spark, data_dir, "repl_columns"))


def replication_update_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = _t(spark, data_dir, "repl_columns")
    return rp.replication_update_plan(cols, rp.schema_drift(cols))


def column_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    return rn.column_renames(_t(spark, data_dir, "repl_columns"))


def command_arrivals(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return rp.command_arrivals(_t(spark, data_dir, "repl_commands"), _t(spark, data_dir, "repl_tracers"), as_of)


def subscriber_staleness(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return rp.subscriber_staleness(_t(spark, data_dir, "repl_tracers"), as_of, MAX_REPLICATION_LAG_S)


# ------------------------------------------------------------------- fleet

def fleet_health_scorecard(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    targets = rg.select_targets(_t(spark, data_dir, "servers"))
    return fl.fleet_health_scorecard(
        targets, backup_status(spark, data_dir, as_of), parse_events(spark, data_dir),
        _t(spark, data_dir, "perf_counters"), server_restarts(spark, data_dir),
        replication_lag(spark, data_dir, as_of),
        errors_from="2026-12-25 00:00:00", errors_to=as_of,
        cpu_from="2026-12-31 00:00:00", cpu_to=as_of)


def collection_coverage(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return fl.collection_coverage(
        rg.select_targets(_t(spark, data_dir, "servers")), _t(spark, data_dir, "database_snapshots"),
        _t(spark, data_dir, "backups"), _t(spark, data_dir, "xevents"),
        _t(spark, data_dir, "perf_counters"), _t(spark, data_dir, "repl_commands"), as_of)


def incident_timeline(spark: SparkSession, data_dir: str, min_severity: int = 16,
                      min_block_us: int = 60_000_000) -> DataFrame:
    is_error = (F.col("event_name") == "error_raised") & (F.col("severity") >= min_severity)
    notable = parse_events(spark, data_dir).filter(
        ~F.col("is_malformed") & (is_error | (F.col("event_name") == "blocked_report")))
    # Errors and blocking chains both come from this small slice; a lineage
    # cut in the shared folder lets them share one parse of the event table.
    shared_dir(spark)
    notable = notable.checkpoint(eager=True)
    errors = notable.filter(is_error)
    chains = ev.blocking_chains(notable).filter(F.col("max_wait_us") >= min_block_us)
    bad = _t(spark, data_dir, "backups").dropDuplicates().filter(F.col("finished_at") < F.col("started_at"))
    return fl.incident_timeline(errors, deadlock_victims(spark, data_dir), chains,
                                server_restarts(spark, data_dir), bad)


def incident_context(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    parsed = ev.parse_events(_t(spark, data_dir, "xevents"), {}, columns=["server_id", "ts", "event_name", "is_malformed"])
    return ic.incident_context(_t(spark, data_dir, "incidents"), _t(spark, data_dir, "server_load"), parsed,
                               _t(spark, data_dir, "backups"), hours)


def incident_precursors(spark: SparkSession, data_dir: str, opened_from: str = "2026-12-19 00:00:00") -> DataFrame:
    parsed = ev.parse_events(_t(spark, data_dir, "xevents"), {}, columns=["server_id", "ts", "event_name", "is_malformed"])
    return ic.incident_precursors(_t(spark, data_dir, "incidents"), ic.signals(parsed, _t(spark, data_dir, "server_load")), opened_from)


def daily_fleet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.daily_fleet_report(describe_servers(spark, data_dir), _t(spark, data_dir, "xevents"),
                                 parse_events(spark, data_dir), _t(spark, data_dir, "backups"),
                                 _t(spark, data_dir, "repl_commands"))


def backup_cpu_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.backup_cpu_impact(_t(spark, data_dir, "backups"), _t(spark, data_dir, "perf_counters"))


def idle_databases(spark: SparkSession, data_dir: str, window_start: str = "2026-12-02 00:00:00",
                   window_end: str = AS_OF) -> DataFrame:
    latest = inv.latest_run(_t(spark, data_dir, "database_snapshots"))
    parsed = parse_events(spark, data_dir).filter(~F.col("is_malformed"))
    return fl.idle_databases(latest, _t(spark, data_dir, "backups"), parsed, window_start, window_end)


# ------------------------------------------------------ models and scores

def statement_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Statement shapes grouped into workload families by text and cost."""
    return md.statement_clusters(_statements(spark, data_dir), k)


def server_workload_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Servers grouped by similar counter and event profiles, for capacity planning."""
    feats = md.server_workload_features(counter_rates(spark, data_dir), _t(spark, data_dir, "perf_counters"),
                                        parse_events(spark, data_dir))
    return md.server_workload_clusters(feats, k)


def cpu_forecast(spark: SparkSession, data_dir: str, history_days: int = 7) -> DataFrame:
    """Hourly CPU forecast for the day after each server's last sample."""
    return md.cpu_forecast(_t(spark, data_dir, "perf_counters"), history_days)


def replication_lag_forecast(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                             horizon_hours: float = 6.0) -> DataFrame:
    """Replication jobs expected to be late within the next hours."""
    return md.replication_lag_forecast(_t(spark, data_dir, "repl_commands"), as_of, horizon_hours,
                                       max_lag_s=MAX_REPLICATION_LAG_S)


def _risk_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    parsed = ev.parse_events(_t(spark, data_dir, "xevents"), {}, columns=["server_id", "event_name", "is_malformed"])
    return rg.select_targets(_t(spark, data_dir, "servers")), _t(spark, data_dir, "incidents"), parsed


def server_risk_score(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Risk of an incident in the coming week for every active server, learned from past incidents."""
    return rk.server_risk_score(*_risk_inputs(spark, data_dir), as_of)


def incident_risk_backtest(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Precision and recall of the incident risk over the last two weeks, next to naming last week's servers again."""
    return rk.risk_backtest(*_risk_inputs(spark, data_dir), as_of)
