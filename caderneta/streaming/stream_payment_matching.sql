WITH ledger AS (SELECT *, read_date(data_pagamento) AS registered_on FROM payment_ledger),
detail AS (SELECT *, read_date(data) AS paid_on FROM payment_detail)
SELECT l.row_id AS ledger_row_id, d.row_id AS detail_row_id, l.branch_code, l.codigo_cobranca, registered_on, paid_on,
       d.codigo_aluno, read_number(d.valor)::DOUBLE AS line_amount
FROM ledger l
LEFT JOIN detail d
    ON d.branch_code = l.branch_code AND d.codigo_cobranca = l.codigo_cobranca AND abs(paid_on - registered_on) <= 7
WHERE l.codigo_cobranca IS NOT NULL AND registered_on IS NOT NULL
