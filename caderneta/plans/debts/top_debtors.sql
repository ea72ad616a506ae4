WITH debtors AS (
    SELECT sum(read_number(valor_divida)) AS total, min(read_date(data_vencimento)) AS oldest_due, max(row_id) AS row_id
    FROM debts
    WHERE codigo_aluno IS NOT NULL AND conceito IS DISTINCT FROM 'Juro'
    GROUP BY branch_code, codigo_aluno
    HAVING total > 0
)
SELECT branch_code, (row_number() OVER (PARTITION BY branch_code ORDER BY total DESC, codigo_aluno))::INT AS place,
       codigo_aluno, nome, telefones, total::DOUBLE AS owed,
       total::DOUBLE / sum(total) OVER (PARTITION BY branch_code) AS branch_share, oldest_due
FROM debtors JOIN debts USING (row_id)
QUALIFY place <= 20
