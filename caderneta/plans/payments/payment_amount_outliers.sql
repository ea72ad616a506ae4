WITH tuition AS (
    SELECT row_id, branch_code, curso, codigo_cobranca, read_number(valor) AS amount
    FROM payment_detail WHERE conceito = 'Mensalidade' AND curso IS NOT NULL AND amount IS NOT NULL
),
middles AS (
    SELECT branch_code, curso, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS middle
    FROM tuition GROUP BY branch_code, curso HAVING count(*) >= 10
),
deviations AS (SELECT *, abs(amount - middle) AS deviation FROM tuition JOIN middles USING (branch_code, curso)),
spreads AS (
    SELECT branch_code, curso, list(deviation ORDER BY deviation)[(count(*) + 1) // 2] AS usual
    FROM deviations GROUP BY branch_code, curso
)
SELECT row_id, branch_code, curso, codigo_cobranca, amount::DOUBLE AS valor, middle::DOUBLE AS median,
       usual::DOUBLE AS spread
FROM deviations JOIN spreads USING (branch_code, curso)
WHERE deviation > 5 * usual AND 2 * deviation > abs(middle)
