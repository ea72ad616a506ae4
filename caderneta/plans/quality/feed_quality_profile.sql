WITH cells AS (
    SELECT 'payment_ledger' AS feed, *
    FROM payment_ledger UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, branch_code))))
    UNION ALL SELECT 'payment_detail', *
    FROM payment_detail UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, branch_code))))
    UNION ALL SELECT 'debts', *
    FROM debts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, branch_code))))
    UNION ALL SELECT 'receivables', *
    FROM receivables UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, branch_code))))
    UNION ALL SELECT 'enrollments', *
    FROM enrollments UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, branch_code))))
    UNION ALL SELECT 'attendance', *
    FROM attendance UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, branch_code))))
),
dated AS (
    SELECT *, column_name = 'data' OR starts_with(column_name, 'data_') AS holds_dates,
           CASE WHEN holds_dates THEN read_date(cell) END AS day
    FROM cells
)
SELECT feed, branch_code, column_name, count(*) AS row_count, count(*) FILTER (cell IS NULL) AS null_cells,
       count(*) FILTER (cell = '') AS empty_cells, max(length(cell))::INT AS max_length,
       CASE WHEN holds_dates THEN count(*) FILTER (cell <> '' AND day IS NULL) END AS bad_dates,
       min(day) AS min_date, max(day) AS max_date
FROM dated
GROUP BY feed, branch_code, column_name, holds_dates
