SELECT row_id, branch_code, codigo_aluno, nome_turma, data_aula, sala_aula, presente
FROM attendance
WHERE contains(sala_aula, 'Cozinha')
