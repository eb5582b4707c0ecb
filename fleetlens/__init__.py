"""fleetlens: database-fleet monitoring analytics on Apache Spark.

The package keeps a registry of managed database servers, plans and audits
the remote links used to collect from them, ingests what the collectors
bring back (inventory snapshots, backup history, extended events,
performance counters, replication commands and column catalogs) and reports
on it.  Every operator is a function from DataFrames to DataFrames built from
Spark's own expressions, so Catalyst plans it and the work runs on executors.

Layout:

* ``sources``    reading the stored tables (with schema checks) and remote reads
* ``functions``  column expressions shared by the operators
* ``operators``  the DataFrame-to-DataFrame building blocks, one module per area
* ``plans``      end-to-end jobs and reports over a folder of tables
* ``streaming``  Structured Streaming versions of the continuous reports
"""

__version__ = "0.1.0"
