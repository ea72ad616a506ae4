WITH totalled AS (
    SELECT row_id, branch_code, codigo_cobranca, read_number(valor) AS amount,
           sum(amount) OVER (PARTITION BY branch_code ORDER BY row_id) AS total
    FROM payment_ledger WHERE estado = 'confirmado' AND amount > 0
)
SELECT row_id, branch_code, codigo_cobranca, amount::DOUBLE AS valor, total::DOUBLE AS running_total,
       (floor(total + 5000)::HUGEINT // 10000 - floor(total - amount + 5000)::HUGEINT // 10000)::BIGINT AS hits
FROM totalled
WHERE hits > 0
