WITH ledger AS (
    SELECT branch_code, codigo_cobranca, count(*) AS n, sum(read_number(valor)) AS amount
    FROM payment_ledger WHERE codigo_cobranca IS NOT NULL GROUP BY ALL
),
detail AS (
    SELECT branch_code, codigo_cobranca, count(*) AS n, sum(read_number(valor)) AS amount
    FROM payment_detail WHERE codigo_cobranca IS NOT NULL GROUP BY ALL
)
SELECT branch_code, codigo_cobranca, coalesce(l.n, 0) AS ledger_rows, coalesce(d.n, 0) AS detail_rows,
       coalesce(l.amount, 0)::DOUBLE AS ledger_amount, coalesce(d.amount, 0)::DOUBLE AS detail_amount,
       (coalesce(l.amount, 0) - coalesce(d.amount, 0))::DOUBLE AS difference,
       CASE WHEN d.n IS NULL THEN 'ledger_only' WHEN l.n IS NULL THEN 'detail_only'
            WHEN difference = 0 THEN 'equal' ELSE 'differs' END AS verdict
FROM ledger l FULL JOIN detail d USING (branch_code, codigo_cobranca)
