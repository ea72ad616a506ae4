WITH kitchen AS (
    SELECT * FROM attendance
    WHERE contains(sala_aula, 'Cozinha') AND codigo_aluno IS NOT NULL AND nome_turma IS NOT NULL
      AND presente IS NOT NULL
)
SELECT branch_code, codigo_aluno, nome_turma, status, count(*) FILTER (presente = status) AS marks
FROM (SELECT *, unnest((SELECT list(DISTINCT presente) FROM kitchen)) AS status FROM kitchen)
GROUP BY ALL
