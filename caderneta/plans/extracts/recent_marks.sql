SELECT row_id, branch_code, codigo_aluno, nome_turma, data_aula, sala_aula, presente
FROM ${dated_marks}
QUALIFY data_aula >= max(data_aula) OVER () - 30
