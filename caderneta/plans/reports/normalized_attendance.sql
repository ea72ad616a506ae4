SELECT codigo_aluno AS CodigoAluno, nome AS Nome, documento AS Documento, telefone AS Telefone,
       disciplina AS Disciplina, codigo_turma AS CodigoTurma, codigo_ciclo AS CodigoCiclo, nome_turma AS NomeTurma,
       read_date(data_aula) AS DataAula, horario_aula AS HorarioAula, sala_aula AS SalaAula,
       professor AS Professor, presente AS Presente, read_shift(horario_aula) AS Turno, unidade AS Unidade
FROM attendance JOIN branches USING (branch_code)
