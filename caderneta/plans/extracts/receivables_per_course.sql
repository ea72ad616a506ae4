SELECT branch_code, curso, count(*) AS installments, coalesce(sum(read_number(saldo)), 0)::DOUBLE AS amount,
       min(read_date(data_vencimento)) AS first_due, max(read_date(data_vencimento)) AS last_due
FROM receivables
WHERE conceito IS DISTINCT FROM 'Juro' AND curso IS NOT NULL
GROUP BY ALL
