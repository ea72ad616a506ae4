WITH current_versions AS (
    SELECT *, read_date(data_pagamento) AS pay_date FROM ledger_refetches
    WHERE codigo_cobranca IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY branch_code, codigo_cobranca ORDER BY fetched_at DESC, row_id DESC) = 1
)
SELECT branch_code, pay_date, count(*) AS payments, sum(read_number(valor))::DOUBLE AS amount,
       max(fetched_at) AS last_fetched_at
FROM current_versions
WHERE estado = 'confirmado' AND pay_date IS NOT NULL AND read_number(valor) IS NOT NULL
GROUP BY ALL
