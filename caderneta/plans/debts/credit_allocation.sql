WITH payers AS (
    SELECT branch_code, codigo_cobranca, first(codigo_aluno ORDER BY row_id) AS codigo_aluno
    FROM payment_detail GROUP BY ALL
),
credits AS (
    SELECT row_id, branch_code, codigo_aluno, read_number(saldo) AS size,
           sum(size) OVER (
               PARTITION BY branch_code, codigo_aluno ORDER BY read_date(data_pagamento) NULLS LAST, row_id
           ) AS total
    FROM payment_ledger JOIN payers USING (branch_code, codigo_cobranca)
    WHERE estado = 'confirmado' AND size > 0
      AND row_id IN (SELECT min(row_id) FROM payment_ledger GROUP BY branch_code, codigo_cobranca)
),
owed AS (
    SELECT row_id, branch_code, codigo_aluno, read_number(valor_divida) AS size,
           sum(size) OVER (
               PARTITION BY branch_code, codigo_aluno ORDER BY read_date(data_vencimento) NULLS LAST, row_id
           ) AS total
    FROM debts WHERE conceito IS DISTINCT FROM 'Juro' AND size > 0
)
SELECT c.row_id AS ledger_row_id, d.row_id AS debt_row_id, branch_code, codigo_aluno,
       (least(c.total, d.total) - greatest(c.total - c.size, d.total - d.size))::DOUBLE AS amount,
       greatest(d.total - c.total, 0)::DOUBLE AS debt_left
FROM credits c JOIN owed d USING (branch_code, codigo_aluno)
WHERE amount > 0
