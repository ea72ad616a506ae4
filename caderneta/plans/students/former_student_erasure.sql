WITH activity AS (
    SELECT branch_code, codigo_aluno, read_date(data) AS day FROM payment_detail
    UNION ALL SELECT branch_code, codigo_aluno, read_date(data_aula) FROM attendance
    UNION ALL SELECT branch_code, codigo_aluno, read_date(data_matricula) FROM enrollments
    UNION ALL SELECT branch_code, codigo_aluno, read_date(data_baixa) FROM enrollments
),
former AS (
    SELECT branch_code, codigo_aluno, true AS gone FROM activity GROUP BY ALL HAVING max(day) < DATE '2024-07-01'
    EXCEPT SELECT branch_code, codigo_aluno, true FROM debts
    EXCEPT SELECT branch_code, codigo_aluno, true FROM receivables
    EXCEPT SELECT branch_code, codigo_aluno, true FROM enrollments WHERE estado ILIKE 'hab%'
),
lines AS (SELECT * FROM payment_detail LEFT JOIN former USING (branch_code, codigo_aluno)),
payments AS (SELECT branch_code, codigo_cobranca, count(gone) = count(*) AS gone FROM lines GROUP BY ALL),
flagged AS (
    SELECT 'payment_detail' AS feed, * FROM lines
    UNION ALL BY NAME
    SELECT 'enrollments' AS feed, * FROM enrollments LEFT JOIN former USING (branch_code, codigo_aluno)
    UNION ALL BY NAME SELECT 'attendance' AS feed, * FROM attendance LEFT JOIN former USING (branch_code, codigo_aluno)
    UNION ALL BY NAME
    SELECT 'payment_ledger' AS feed, * FROM payment_ledger LEFT JOIN payments USING (branch_code, codigo_cobranca)
)
SELECT feed, row_id, branch_code, codigo_aluno, coalesce(gone, false) AS erased,
       if(gone, NULL, nome) AS nome, if(gone, NULL, documento) AS documento, if(gone, NULL, email) AS email,
       if(gone, NULL, telefone) AS telefone, if(gone, NULL, endereco) AS endereco, if(gone, NULL, bairro) AS bairro,
       if(gone, NULL, cep) AS cep
FROM flagged
