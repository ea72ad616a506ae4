SELECT codigo_aluno AS CodigoAluno, matricula AS Matricula, nome AS Nome, curso AS Curso, turma AS Turma,
       ciclo AS Ciclo, read_date(data_matricula) AS DataMatricula, estado AS Estado, telefone AS Telefone,
       read_date(data_baixa) AS DataBaixa, unidade AS Unidade
FROM enrollments JOIN branches USING (branch_code)
