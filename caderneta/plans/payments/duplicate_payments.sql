WITH payments AS (
    SELECT *, read_document(documento) AS payer
    FROM ${takings}
    WHERE valor > 0 AND payer IS NOT NULL AND codigo_cobranca IS NOT NULL
      AND row_id IN (SELECT min(row_id) FROM payment_ledger GROUP BY branch_code, codigo_cobranca)
)
SELECT branch_code, codigo_cobranca, lag(codigo_cobranca) OVER alike AS previous_code, payer, p.valor::DOUBLE AS valor,
       data_pagamento, (data_pagamento - lag(data_pagamento) OVER alike)::INT AS days_apart
FROM payments p
WINDOW alike AS (PARTITION BY branch_code, payer, p.valor ORDER BY data_pagamento, row_id)
QUALIFY days_apart <= 3
