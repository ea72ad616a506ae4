WITH taught AS (SELECT *, date_trunc('month', data_aula)::DATE AS month FROM ${timed_marks} WHERE professor <> ''),
every_minute AS (
    SELECT *, unnest(range(starts, ends)) AS minute
    FROM (SELECT DISTINCT branch_code, professor, month, data_aula, starts, ends FROM taught)
),
workload AS (
    SELECT branch_code, professor, month, count(*) FILTER (minute = starts) AS slots,
           count(DISTINCT data_aula) AS teaching_days, count(*) AS booked_minutes,
           count(DISTINCT (data_aula, minute)) AS worked_minutes
    FROM every_minute GROUP BY ALL
)
SELECT * FROM workload
JOIN (SELECT branch_code, professor, month, count(DISTINCT codigo_aluno) AS students FROM taught GROUP BY ALL)
    USING (branch_code, professor, month)
