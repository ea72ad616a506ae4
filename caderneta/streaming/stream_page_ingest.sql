WITH stored AS (
    SELECT page_id, count(*) AS n, sum(len(cells) - list_count(cells)) AS missing FROM ${scan_report_pages} GROUP BY ALL
)
SELECT feed, branch_code, run_date, count(*) FILTER (verdict IN ('ok', 'empty')) AS sound_pages,
       count(*) - sound_pages AS bad_pages, coalesce(sum(n), 0)::BIGINT AS stored_rows,
       coalesce(sum(missing), 0)::BIGINT AS null_cells
FROM ${landing_page_audit} audit LEFT JOIN stored USING (page_id)
GROUP BY feed, branch_code, run_date
