WITH published AS (
    SELECT feed, branch_code, run_date, count(*) FILTER (verdict IN ('ok', 'empty')) AS sound, count(*) - sound AS bad,
           sum(row_count) FILTER (verdict = 'ok') AS total
    FROM ${landing_page_audit}
    GROUP BY feed, branch_code, run_date
    HAVING sound > 0
    QUALIFY run_date = max(run_date) OVER (PARTITION BY feed, branch_code)
),
expected AS (
    SELECT *, unnest(['payment_ledger', 'payment_detail', 'debts', 'receivables', 'enrollments', 'attendance']) AS feed,
           (SELECT max(run_date) FROM report_pages) AS latest_run
    FROM branches
)
SELECT unidade, feed, run_date, (latest_run - run_date)::INT AS days_behind,
       coalesce(sound, 0) AS sound_pages, coalesce(bad, 0) AS bad_pages, coalesce(total, 0)::BIGINT AS row_count,
       CASE WHEN run_date IS NULL THEN 'missing' WHEN days_behind > 0 THEN 'stale' WHEN bad > 0 THEN 'doubtful'
            ELSE 'fresh' END AS status
FROM expected LEFT JOIN published USING (feed, branch_code)
