-- One row per counter sample with its date.
SELECT DISTINCT *, CAST(ts AS DATE) AS sample_date FROM perf_counters
