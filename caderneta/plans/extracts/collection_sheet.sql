SELECT nome, telefones, email, total_divida, data_vencimento, branch_code, codigo_aluno FROM debts
