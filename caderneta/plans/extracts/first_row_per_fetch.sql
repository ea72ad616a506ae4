SELECT * FROM ${scan_report_pages}
QUALIFY row_number() OVER (PARTITION BY feed, branch_code, run_date ORDER BY page_id, row_pos) = 1
