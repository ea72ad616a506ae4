SELECT branch_code, nome FROM payment_ledger
UNION BY NAME SELECT branch_code, codigo_aluno, nome, email FROM payment_detail
UNION BY NAME SELECT branch_code, codigo_aluno, nome, email, telefones FROM debts
UNION BY NAME SELECT branch_code, codigo_aluno, nome, telefones FROM receivables
UNION BY NAME SELECT branch_code, codigo_aluno, nome, telefone FROM enrollments
UNION BY NAME SELECT branch_code, codigo_aluno, nome, telefone FROM attendance
