SELECT branch_code, usuario, pay_date, count(*) AS line_count, count(DISTINCT codigo_cobranca) AS payments,
       coalesce(sum(amount) FILTER (estado = 'confirmado' AND forma_pagamento = 'Dinheiro'), 0)::DOUBLE AS cash,
       coalesce(
           sum(amount) FILTER (estado = 'confirmado' AND forma_pagamento IS DISTINCT FROM 'Dinheiro'), 0
       )::DOUBLE AS non_cash,
       coalesce(sum(amount) FILTER (estado = 'pendente'), 0)::DOUBLE AS pending,
       coalesce(sum(amount) FILTER (estado = 'anulado'), 0)::DOUBLE AS voided
FROM (SELECT *, read_date(data) AS pay_date, read_number(valor) AS amount FROM payment_detail)
WHERE usuario IS NOT NULL AND pay_date IS NOT NULL
GROUP BY ALL
