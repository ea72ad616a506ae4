WITH widths (feed, width) AS (
    VALUES ('payment_ledger', 15), ('payment_detail', 18), ('debts', 13), ('receivables', 12),
           ('enrollments', 10), ('attendance', 13)
),
counted AS (
    SELECT *, CASE WHEN width IS NOT NULL THEN len(elements) END AS row_count,
           row_count - len(list_filter(elements, lambda element: json_array_length(element) = width)) AS bad_rows
    FROM ${parsed_pages} LEFT JOIN widths USING (feed)
)
SELECT page_id, feed, branch_code, run_date, deliveries,
       CASE WHEN width IS NULL THEN 'unknown_feed' WHEN NOT is_object THEN 'not_json'
            WHEN row_count IS NULL THEN 'no_data' WHEN row_count = 0 THEN 'empty'
            WHEN bad_rows > 0 THEN 'wrong_width' ELSE 'ok' END AS verdict,
       row_count, bad_rows
FROM counted
