"""The masked export: joins by name still work, and nothing tells a name."""

import os

from pyspark.sql import functions as F

from fleetlens.functions.common import name_key
from fleetlens.plans import export
from fleetlens.sources.tables import read_table


def test_masked_tables_keep_rows_and_joins_but_no_names(spark, data_root, scratch):
    path = os.path.join(data_root, "sf0.001")
    # Made up for the test.
    export.masked_export(spark, path, scratch, secret="not a real secret")
    tables = {t: spark.read.parquet(f"{scratch}/export/{t}.parquet") for t in export.MASKED_COLUMNS}
    for name, table in tables.items():
        assert table.count() == read_table(spark, path, name).count()
    assert "payload" not in tables["xevents"].columns

    def matches(servers, links):
        return servers.join(links, name_key("server_name") == name_key("link_name")).count()
    assert matches(tables["servers"], tables["links"]) == matches(read_table(spark, path, "servers"), read_table(spark, path, "links")) > 0
    names = spark.read.parquet(f"{scratch}/names")
    assert names.count() == names.select("replacement").distinct().count()
    blank = F.trim("server_name") == ""
    assert tables["servers"].filter(blank).count() == read_table(spark, path, "servers").filter(blank).count()
