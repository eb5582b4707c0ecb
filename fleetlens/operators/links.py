"""Remote links: endpoints, the links a collection needs, and option audits.

The central host reaches each managed server through a named link.  A link
is named after the server (``host`` or ``host,port``); a cloud database also
needs one link per database, named ``host.database``.  Each link carries 13
options whose expected values form the baseline below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.common import name_key

CLOUD_SUFFIX = ".cloud.example.test"
DEFAULT_PORT = 1433

# Expected link options: option name and value (None means the option is set
# to NULL), in the order the link setup applies them.
BASELINE_OPTIONS = [
    ("collation compatible", "false"),
    ("data access", "true"),
    ("dist", "false"),
    ("pub", "false"),
    ("rpc", "true"),
    ("rpc out", "true"),
    ("sub", "false"),
    ("connect timeout", "0"),
    ("collation name", None),
    ("lazy schema validation", "false"),
    ("query timeout", "0"),
    ("use remote collation", "true"),
    ("remote proc transaction promotion", "true"),
]


def parse_endpoints(servers: DataFrame, cloud_suffix: str = CLOUD_SUFFIX,
                    default_port: int = DEFAULT_PORT) -> DataFrame:
    """Host, port, platform and validity of every server name.

    host is the lower-cased, trimmed text before the first comma; the port is
    the integer after it (1 to 65535) or ``default_port`` when there is none.
    An explicit ``platform`` wins; otherwise a host under ``cloud_suffix``
    with one label before it is a cloud database, with more a managed
    instance, and any other host standalone.  Adds ``host, port_text, port,
    platform, is_valid``.
    """
    name = F.col("server_name")
    has_comma = F.instr(name, ",") > 0
    host = F.lower(F.trim(F.when(has_comma, F.substring_index(name, ",", 1)).otherwise(name)))
    port_text = F.when(has_comma, F.trim(F.expr("substr(server_name, instr(server_name, ',') + 1)")))
    port_num = port_text.try_cast("int")
    port = (F.when(port_text.isNull(), F.lit(default_port))
            .when(port_num.between(1, 65535) & F.regexp_like(port_text, F.lit(r"^[+-]?[0-9]+$")),
                  port_num))
    suffix = cloud_suffix.lower()
    prefix = F.expr(f"substr(_host, 1, length(_host) - {len(suffix)})")
    inferred = (F.when(F.col("_host") == "", F.lit(None).cast("string"))
                .when(~F.col("_host").endswith(suffix), F.lit("standalone"))
                .when(F.instr(prefix, ".") == 0, F.lit("cloud_database"))
                .otherwise(F.lit("managed_instance")))
    out = (servers.withColumn("_host", host).withColumn("_port_text", port_text)
           .withColumn("_port", port.cast("int")))
    return (out.withColumn("platform", F.coalesce(F.col("platform"), inferred))
            .withColumn("is_valid", (F.col("_host") != "") & F.col("_port").isNotNull())
            .withColumnRenamed("_host", "host").withColumnRenamed("_port_text", "port_text")
            .withColumnRenamed("_port", "port"))


def latest_rows(df: DataFrame, key: str, ts_col: str) -> DataFrame:
    """Rows of each ``key`` at its greatest ``ts_col``.

    A grouped max joined back: the aggregate is map-side combined, so one
    heavy key does not become one heavy task.
    """
    last = df.groupBy(key).agg(F.max(ts_col).alias(ts_col))
    return df.join(last, [key, ts_col], "left_semi")


def plan_links(endpoints: DataFrame, databases: DataFrame) -> DataFrame:
    """Links a collection needs: one per valid server, plus one per cloud database.

    ``endpoints`` is ``parse_endpoints`` output; ``databases`` holds each
    server's latest inventory (``server_id, database_name``).  Colliding names
    (ignoring case) keep the lowest ``server_id``.
    """
    ep = endpoints.filter("is_valid")
    source = F.when(F.col("port_text").isNotNull(), F.concat_ws(",", "host", "port_text")).otherwise(F.col("host"))
    host_links = ep.select(
        source.alias("link_name"), "server_id", source.alias("data_source"),
        F.when(F.col("platform") == "cloud_database", F.lit("master")).alias("catalog"),
        "remote_user", "platform", F.lit(0).alias("_kind"))
    cloud = ep.filter(F.col("platform") == "cloud_database").select(
        "server_id", "host", source.alias("data_source"), "remote_user", "platform")
    dbs = databases.select("server_id", "database_name").distinct().filter(
        F.lower(F.col("database_name")) != "master")
    db_links = cloud.join(dbs, "server_id").select(
        F.concat(F.col("host"), F.lit("."), F.col("database_name")).alias("link_name"),
        "server_id", "data_source", F.col("database_name").alias("catalog"),
        "remote_user", "platform", F.lit(1).alias("_kind"))
    links = host_links.unionByName(db_links)
    w = Window.partitionBy(F.lower("link_name")).orderBy("server_id", "_kind", "catalog")
    return (links.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select("link_name", "server_id", "data_source", "catalog", "remote_user", "platform"))


def reconcile_links(desired: DataFrame, actual: DataFrame) -> DataFrame:
    """Links to ``add``, ``replace`` or ``drop`` so the catalog matches the plan.

    Keyed on ``lower(link_name)``.  A link is replaced when its data source or
    catalog differs ignoring case, or its user differs exactly (NULL equals
    NULL).  Unchanged links are left out.
    """
    d = desired.select(F.lower("link_name").alias("_k"), F.col("link_name").alias("d_name"),
                       F.col("data_source").alias("d_src"), F.col("catalog").alias("d_cat"),
                       F.col("remote_user").alias("d_user"))
    a = actual.select(F.lower("link_name").alias("_k"), F.col("link_name").alias("a_name"),
                      F.col("data_source").alias("a_src"), F.col("catalog").alias("a_cat"),
                      F.col("remote_user").alias("a_user"))
    j = d.join(a, "_k", "full_outer")
    changed = (~F.lower("d_src").eqNullSafe(F.lower("a_src"))
               | ~F.lower("d_cat").eqNullSafe(F.lower("a_cat"))
               | ~F.col("d_user").eqNullSafe(F.col("a_user")))
    action = (F.when(F.col("a_name").isNull(), F.lit("add"))
              .when(F.col("d_name").isNull(), F.lit("drop"))
              .when(changed, F.lit("replace")))
    return (j.withColumn("action", action).filter(F.col("action").isNotNull())
            .select(F.coalesce("d_name", "a_name").alias("link_name"), "action"))


def effective_options(option_log: DataFrame, as_of=None) -> DataFrame:
    """Latest setting of each (link, option) from the option log.

    Keys are ``lower(trim(...))`` of link and option names.  The row with the
    highest ``seq`` wins, and a NULL value there is a real setting.  With
    ``as_of``, rows set after it are ignored.
    """
    log = option_log
    if as_of is not None:
        from fleetlens.functions.common import ts_lit
        log = log.filter(F.col("set_at") <= ts_lit(as_of))
    latest = F.max_by(F.struct("option_value", "set_at", "seq"), "seq")
    return (log.groupBy(name_key("link_name").alias("link_name"),
                        name_key("option_name").alias("option_name"))
            .agg(latest.alias("_l"))
            .select("link_name", "option_name", "_l.option_value", "_l.set_at", "_l.seq"))


def audit_link_options(links: DataFrame, option_log: DataFrame,
                       baseline: list[tuple[str, str | None]] = BASELINE_OPTIONS) -> DataFrame:
    """Each catalog link's effective baseline options against the baseline.

    One row per link and baseline option: ``link_name, option_name,
    expected, actual, status`` where status is ``ok``, ``differs`` or
    ``missing``.  Each link row is expanded into its baseline options with a
    generator over a constant array, so no join pairs links with options.
    """
    eff = (effective_options(option_log)
           .select(F.col("link_name").alias("_lk"), F.col("option_name").alias("_ok"),
                   F.col("option_value").alias("actual"), F.lit(True).alias("_present")))
    options = F.array(*[F.struct(F.lit(n).alias("option_name"),
                                 F.lit(v).cast("string").alias("expected"))
                        for n, v in baseline])
    pairs = (links.select("link_name", name_key("link_name").alias("_lk"),
                          F.explode(options).alias("_b"))
             .select("link_name", "_lk", "_b.option_name", "_b.expected")
             .withColumn("_ok", name_key("option_name")))
    j = pairs.join(eff, ["_lk", "_ok"], "left")
    status = (F.when(F.col("_present").isNull(), F.lit("missing"))
              .when(F.lower("actual").eqNullSafe(F.lower("expected")), F.lit("ok"))
              .otherwise(F.lit("differs")))
    return j.select("link_name", "option_name", "expected", "actual", status.alias("status"))


def link_option_drift_by_environment(audit: DataFrame, servers_described: DataFrame) -> DataFrame:
    """Per environment: matched links, drifting links and option-row counts.

    A link belongs to the server with the lowest id whose trimmed, lower-cased
    name equals the lower-cased link name; links matching no server drop out.
    """
    owner = (servers_described
             .groupBy(name_key("server_name").alias("_lk"))
             .agg(F.min_by(F.struct("server_id", "environment_name"), "server_id").alias("_o"))
             .select("_lk", "_o.environment_name"))
    per_link = (audit.groupBy("link_name")
                .agg(F.count_if(F.col("status") == "differs").alias("_d"),
                     F.count_if(F.col("status") == "missing").alias("_m"),
                     F.count_if(F.col("status") != "ok").alias("_bad"))
                .withColumn("_lk", F.lower("link_name")))
    j = per_link.join(owner, "_lk")
    return (j.groupBy("environment_name")
            .agg(F.count(F.lit(1)).alias("links"),
                 F.count_if(F.col("_bad") > 0).alias("drifting_links"),
                 F.sum("_d").cast("long").alias("differs_count"),
                 F.sum("_m").cast("long").alias("missing_count")))
