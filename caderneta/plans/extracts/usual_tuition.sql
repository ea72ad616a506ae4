WITH amounts AS (
    SELECT branch_code, curso, read_number(valor)::DOUBLE AS amount, count(*) AS n
    FROM payment_detail WHERE conceito = 'Mensalidade' AND curso IS NOT NULL GROUP BY ALL
)
SELECT branch_code, curso, first(amount ORDER BY amount IS NULL, n DESC, amount) AS usual_amount
FROM amounts
GROUP BY ALL
