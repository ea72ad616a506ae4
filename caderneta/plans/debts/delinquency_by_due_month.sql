WITH due (branch_code, day, paid, unpaid) AS (
    SELECT branch_code, read_date(data_vencimento), read_number(valor), 0
    FROM payment_ledger WHERE estado = 'confirmado'
    UNION ALL
    SELECT branch_code, read_date(data_vencimento), 0, read_number(valor_divida)
    FROM debts WHERE conceito IS DISTINCT FROM 'Juro'
),
monthly AS (
    SELECT branch_code, date_trunc('month', day)::DATE AS due_month, sum(paid) AS paid, sum(unpaid) AS unpaid
    FROM due WHERE day IS NOT NULL AND due.paid + due.unpaid IS NOT NULL GROUP BY ALL
)
SELECT branch_code, due_month, paid::DOUBLE AS collected, unpaid::DOUBLE AS overdue,
       unpaid::DOUBLE / nullif(paid + unpaid, 0) AS delinquency,
       (sum(unpaid) OVER twelve)::DOUBLE / nullif(sum(paid + unpaid) OVER twelve, 0) AS delinquency_12m
FROM monthly
WINDOW twelve AS (PARTITION BY branch_code ORDER BY due_month RANGE INTERVAL 11 MONTHS PRECEDING)
