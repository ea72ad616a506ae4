SELECT branch_code,
       row_number() OVER (
           PARTITION BY branch_code ORDER BY read_number(codigo_cobranca) DESC NULLS LAST, row_id
       ) AS line_no,
       row_id, codigo_cobranca, nome, estado, read_date(l.data_pagamento) AS data_pagamento,
       read_number(l.valor)::DOUBLE AS valor
FROM payment_ledger l
WHERE read_date(l.data_pagamento) BETWEEN DATE '2000-04-01' AND DATE '2030-04-01'
