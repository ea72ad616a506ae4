WITH coming AS (
    SELECT *, date_trunc('month', read_date(data_vencimento))::DATE AS month
    FROM receivables WHERE conceito IS DISTINCT FROM 'Juro' AND read_date(data_vencimento) > DATE '2025-06-30'
),
calendar AS (
    SELECT branch_code, unnest(generate_series(DATE '2025-07-01', max(coming.month), INTERVAL 1 MONTH))::DATE AS month
    FROM coming GROUP BY branch_code
)
SELECT branch_code, month, count(row_id) AS installments, count(DISTINCT codigo_aluno) AS students,
       coalesce(sum(read_number(saldo)), 0)::DOUBLE AS expected,
       coalesce(sum(sum(read_number(saldo))) OVER (PARTITION BY branch_code ORDER BY month), 0)::DOUBLE AS cumulative
FROM calendar LEFT JOIN coming USING (branch_code, month)
GROUP BY branch_code, month
