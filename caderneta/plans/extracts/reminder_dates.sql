SELECT row_id, branch_code, codigo_aluno, read_date(data_vencimento) AS due_on, due_on - 10 AS remind_on
FROM receivables
