WITH versions AS (
    SELECT * FROM payment_ledger QUALIFY row_id = min(row_id) OVER (PARTITION BY branch_code, codigo_cobranca)
    UNION ALL BY NAME
    SELECT * FROM ledger_refetches
)
SELECT branch_code, codigo_cobranca, nome, forma_pagamento, estado, read_date(v.data_pagamento) AS data_pagamento,
       read_number(v.valor)::DOUBLE AS valor, fetched_at,
       CASE WHEN fetched_at IS NULL THEN 'kept'
            WHEN bool_or(fetched_at IS NULL) OVER payment THEN 'updated' ELSE 'inserted' END AS action
FROM versions v
WHERE codigo_cobranca IS NOT NULL
WINDOW payment AS (PARTITION BY branch_code, codigo_cobranca)
QUALIFY row_number() OVER (payment ORDER BY fetched_at DESC NULLS LAST, row_id DESC) = 1
