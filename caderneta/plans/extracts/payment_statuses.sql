SELECT branch_code, periodo, count(*) FILTER (estado = 'confirmado') AS confirmed,
       count(*) FILTER (estado = 'pendente') AS pending, count(*) FILTER (estado = 'anulado') AS voided
FROM payment_ledger
WHERE periodo IS NOT NULL AND estado IS NOT NULL
GROUP BY ALL
