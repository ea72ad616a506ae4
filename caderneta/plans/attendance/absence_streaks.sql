WITH days AS (
    SELECT branch_code, codigo_aluno, nome_turma, data_aula, last(presente ORDER BY row_id) AS status
    FROM ${dated_marks} WHERE codigo_aluno IS NOT NULL AND nome_turma IS NOT NULL AND presente IS NOT NULL GROUP BY ALL
),
islands AS (
    SELECT *, sum((status <> 'Ausente')::INT) OVER lessons AS island, lead(data_aula) OVER lessons AS next_day
    FROM days WINDOW lessons AS (PARTITION BY branch_code, codigo_aluno, nome_turma ORDER BY data_aula)
)
SELECT branch_code, codigo_aluno, nome_turma, min(data_aula) AS first_day, max(data_aula) AS last_day,
       count(*) AS missed_days, last(next_day ORDER BY data_aula) AS resumed_on
FROM islands
WHERE status = 'Ausente'
GROUP BY branch_code, codigo_aluno, nome_turma, island
HAVING count(*) >= 3
