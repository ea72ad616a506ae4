SELECT branch_code, codigo_aluno, nome_turma, data_aula, horario_aula, count(*) AS marks,
       count(DISTINCT presente) AS statuses, first(presente ORDER BY row_id) AS first_status,
       last(presente ORDER BY row_id) AS final_status, max(row_id) AS final_row_id
FROM ${dated_marks}
WHERE codigo_aluno IS NOT NULL AND nome_turma IS NOT NULL AND horario_aula IS NOT NULL AND presente IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 2
