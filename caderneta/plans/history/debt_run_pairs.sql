SELECT branch_code, run_date, lag(run_date) OVER (PARTITION BY branch_code ORDER BY run_date) AS previous_run
FROM (SELECT DISTINCT branch_code, run_date FROM debt_snapshots)
QUALIFY previous_run IS NOT NULL
