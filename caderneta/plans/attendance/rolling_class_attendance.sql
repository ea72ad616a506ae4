WITH kitchen AS (
    SELECT branch_code, nome_turma, codigo_aluno, presente, data_aula AS day FROM ${dated_marks}
    WHERE contains(sala_aula, 'Cozinha') AND codigo_aluno IS NOT NULL
      AND presente IN ('Presente', 'Ausente', 'Justificado')
)
SELECT branch_code, nome_turma, data_aula, count(*) FILTER (presente = 'Presente') AS present_30,
       count(*) FILTER (presente = 'Ausente') AS absent_30, count(*) FILTER (presente = 'Justificado') AS excused_30,
       present_30 / count(*) AS presence_rate,
       count(DISTINCT codigo_aluno) FILTER (presente = 'Presente') AS students_30
FROM (SELECT DISTINCT branch_code, nome_turma, day AS data_aula FROM kitchen)
JOIN kitchen USING (branch_code, nome_turma)
WHERE day BETWEEN data_aula - 30 AND data_aula
GROUP BY branch_code, nome_turma, data_aula
