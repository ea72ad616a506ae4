SELECT codigo_aluno AS CodigoAluno, nome AS Nome, email AS Email, telefones AS Telefones,
       read_date(data_vencimento) AS DataVencimento, conceito AS Conceito, parcela AS Parcela,
       valor_divida AS ValorDivida, juro AS Juro, total_divida AS TotalDivida, tipo_divida AS TipoDivida,
       curso AS Curso, turma AS Turma, unidade AS Unidade
FROM debts JOIN branches USING (branch_code)
