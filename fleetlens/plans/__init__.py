"""End-to-end jobs and reports over a folder of fleet tables.

Every function takes a ``SparkSession`` and the folder holding the tables
(plus keyword parameters with the defaults a scheduled run uses) and returns
a DataFrame.  Jobs that store results also write them under the shared
folder named by ``spark.checkpoint.dir``, or under a ``store`` folder given
by the caller.
"""
