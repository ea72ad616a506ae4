SELECT codigo_aluno AS CodigoAluno, nome AS Nome, telefones AS Telefones,
       read_date(data_vencimento) AS DataVencimento, conceito AS Conceito, parcela AS Parcela, saldo AS Saldo,
       juro AS Juro, valor AS Valor, tipo_divida AS TipoDivida, curso AS Curso, turma AS Turma, unidade AS Unidade
FROM receivables JOIN branches USING (branch_code)
