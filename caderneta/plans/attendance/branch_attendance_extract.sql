SELECT row_id, unidade, read_date(a.data_aula) AS data_aula, nome_turma, codigo_aluno, nome, presente
FROM attendance a JOIN branches USING (branch_code)
WHERE unidade IN ('Serra Brumel', 'Campo Ituvel') AND year(read_date(a.data_aula)) = 2024
