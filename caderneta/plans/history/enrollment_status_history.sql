WITH runs AS (
    SELECT *, row_number() OVER branch AS run_no, lead(run_date) OVER branch AS next_run
    FROM (SELECT DISTINCT branch_code, run_date FROM enrollment_snapshots)
    WINDOW branch AS (PARTITION BY branch_code ORDER BY run_date)
),
seen AS (
    SELECT * FROM enrollment_snapshots JOIN runs USING (branch_code, run_date)
    WHERE matricula IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY branch_code, matricula, run_date)
),
stretches AS (
    SELECT branch_code, matricula, estado, turma, min(run_date) AS valid_from,
           last(next_run ORDER BY run_no) AS valid_to
    FROM (
        SELECT *,
               run_no - row_number() OVER (PARTITION BY branch_code, matricula, estado, turma ORDER BY run_no) AS island
        FROM seen
    )
    GROUP BY branch_code, matricula, estado, turma, island
)
SELECT s.branch_code, s.matricula,
       (row_number() OVER (PARTITION BY s.branch_code, s.matricula ORDER BY valid_from))::INT AS version,
       s.estado, s.turma, valid_from, valid_to,
       CASE WHEN n.row_id IS NOT NULL THEN 'changed' WHEN valid_to IS NOT NULL THEN 'removed' END AS ended_by
FROM stretches s
LEFT JOIN seen n ON n.branch_code = s.branch_code AND n.matricula = s.matricula AND n.run_date = s.valid_to
