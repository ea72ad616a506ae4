WITH latest_runs AS (
    SELECT feed, branch_code, max(run_date) AS run_date
    FROM ${landing_page_audit} WHERE verdict IN ('ok', 'empty') GROUP BY ALL
)
SELECT feed, row_number() OVER (ORDER BY page_id, row_pos) AS row_id, branch_code, cells
FROM ${scan_report_pages} JOIN latest_runs USING (feed, branch_code, run_date)
