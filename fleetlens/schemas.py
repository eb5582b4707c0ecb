"""Declared schemas of the fleet tables.

Column names and types of the tables the collectors deliver.  Reads are
checked against these so that a changed upstream type fails loudly at read
time instead of producing wrong numbers later.
"""

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PURPOSES = _struct(("purpose_id", _L), ("purpose_name", _S))
ENVIRONMENTS = _struct(("environment_id", _L), ("environment_name", _S))
SERVERS = _struct(
    ("server_id", _L), ("environment_id", _L), ("purpose_id", _L), ("server_name", _S),
    ("is_active", _B), ("remote_user", _S), ("platform", _S), ("registered_at", _TS),
)
LINKS = _struct(
    ("link_name", _S), ("provider", _S), ("data_source", _S), ("catalog", _S),
    ("remote_user", _S), ("created_at", _TS),
)
LINK_OPTIONS = _struct(
    ("seq", _L), ("link_name", _S), ("option_name", _S), ("option_value", _S), ("set_at", _TS),
)
DATABASE_SNAPSHOTS = _struct(
    ("snapshot_at", _TS), ("server_id", _L), ("database_name", _S), ("size_mb", _L),
    ("state", _S), ("recovery_model", _S), ("compat_level", _I),
)
BACKUPS = _struct(
    ("backup_id", _L), ("server_id", _L), ("database_name", _S), ("backup_type", _S),
    ("started_at", _TS), ("finished_at", _TS), ("size_bytes", _L), ("compressed_bytes", _L),
    ("is_copy_only", _B), ("device", _S),
)
XEVENTS = _struct(
    ("event_id", _L), ("server_id", _L), ("session_name", _S), ("ts", _TS),
    ("received_at", _TS), ("payload", _S),
)
PERF_COUNTERS = _struct(
    ("sample_id", _L), ("server_id", _L), ("counter_name", _S), ("counter_kind", _S),
    ("ts", _TS), ("counter_value", _L),
)
REPL_COMMANDS = _struct(
    ("command_id", _L), ("server_id", _L), ("job_name", _S), ("article", _S),
    ("committed_at", _TS), ("delivered_at", _TS),
)
REPL_COLUMNS = _struct(
    ("captured_at", _TS), ("side", _S), ("server_id", _L), ("job_name", _S),
    ("table_name", _S), ("column_name", _S), ("ordinal", _I), ("data_type", _S),
    ("is_nullable", _B),
)
INCIDENTS = _struct(
    ("incident_id", _L), ("server_id", _L), ("opened_at", _TS), ("closed_at", _TS), ("severity", _I),
    ("category", _S),
)
SERVER_LOAD = _struct(
    ("server_id", _L), ("hour_start", _TS), ("cpu_percent", _I), ("batch_per_s", _L), ("reads_per_s", _L),
)
REPL_TRACERS = _struct(
    ("tracer_id", _L), ("server_id", _L), ("job_name", _S), ("posted_at", _TS), ("latency_s", _L),
)

TABLES = {
    "purposes": PURPOSES,
    "environments": ENVIRONMENTS,
    "servers": SERVERS,
    "links": LINKS,
    "link_options": LINK_OPTIONS,
    "database_snapshots": DATABASE_SNAPSHOTS,
    "backups": BACKUPS,
    "xevents": XEVENTS,
    "perf_counters": PERF_COUNTERS,
    "repl_commands": REPL_COMMANDS,
    "repl_columns": REPL_COLUMNS,
    "incidents": INCIDENTS,
    "server_load": SERVER_LOAD,
    "repl_tracers": REPL_TRACERS,
}

# The six columns the registry restore writes for servers.
REGISTRY_SERVER_COLUMNS = [
    "server_id", "environment_id", "purpose_id", "server_name", "is_active", "remote_user",
]
