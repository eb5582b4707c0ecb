-- One row per replicated command with commit date and clock-skew flag.
SELECT *, CAST(committed_at AS DATE) AS commit_date, coalesce(delivered_at < committed_at, false) AS clock_skew FROM repl_commands
