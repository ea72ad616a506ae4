SELECT branch_code, nome_turma, max(read_date(data_aula)) AS last_lesson
FROM attendance
WHERE nome_turma IS NOT NULL
GROUP BY ALL
