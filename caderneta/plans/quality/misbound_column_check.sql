WITH placed AS (
    SELECT feed, branch_code, run_date, unnest(range(len(cells)))::INT AS cell_pos, unnest(cells) AS cell
    FROM ${scan_report_pages}
),
shaped AS (
    SELECT *, CASE WHEN read_date(cell) IS NOT NULL THEN 'date'
                   WHEN read_number(cell) IS NOT NULL THEN 'number' ELSE 'text' END AS shape
    FROM placed WHERE cell <> ''
),
usual AS (
    SELECT feed, cell_pos, first(shape ORDER BY n DESC, shape) AS usual_shape
    FROM (SELECT feed, cell_pos, shape, count(*) AS n FROM shaped GROUP BY ALL) GROUP BY ALL
),
found AS (
    SELECT feed, branch_code, run_date, cell_pos, first(shape ORDER BY n DESC, shape) AS found_shape,
           sum(n)::BIGINT AS filled_cells, max(n) AS found_cells
    FROM (SELECT feed, branch_code, run_date, cell_pos, shape, count(*) AS n FROM shaped GROUP BY ALL) GROUP BY ALL
)
SELECT feed, branch_code, run_date, cell_pos, usual_shape, found_shape, filled_cells, found_cells
FROM found JOIN usual USING (feed, cell_pos)
WHERE filled_cells >= 5 AND usual_shape <> found_shape
