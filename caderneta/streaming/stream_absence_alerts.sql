WITH kitchen AS (
    SELECT *, max(data_aula) FILTER (contains(presente, 'Presente'))
              OVER (PARTITION BY branch_code, codigo_aluno, nome_turma) AS last_presence
    FROM ${dated_marks} WHERE contains(sala_aula, 'Cozinha') AND codigo_aluno IS NOT NULL AND nome_turma IS NOT NULL
),
missed AS (
    SELECT DISTINCT branch_code, codigo_aluno, nome_turma, last_presence, data_aula
    FROM kitchen WHERE presente = 'Ausente' AND (last_presence IS NULL OR data_aula > last_presence)
)
SELECT branch_code, codigo_aluno, nome_turma, last_presence, count(*) AS missed_days,
       list(data_aula ORDER BY data_aula)[3] AS raised_on, max(data_aula) AS last_missed
FROM missed
GROUP BY ALL
HAVING count(*) >= 3
