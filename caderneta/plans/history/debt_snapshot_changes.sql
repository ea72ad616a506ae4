WITH amounts AS (
    SELECT branch_code, run_date,
           {'codigo_aluno': codigo_aluno, 'curso': curso, 'parcela': parcela,
            'data_vencimento': read_date(data_vencimento)} AS installment,
           coalesce(sum(read_number(valor_divida)), 0) AS amount
    FROM debt_snapshots
    WHERE codigo_aluno IS NOT NULL AND read_date(data_vencimento) IS NOT NULL AND conceito IS DISTINCT FROM 'Juro'
    GROUP BY ALL
)
SELECT p.branch_code, p.run_date, unnest(i.installment), p.previous_run,
       CASE WHEN a.amount IS NULL THEN 'new' WHEN b.amount IS NULL THEN 'cleared' ELSE 'altered' END AS change,
       a.amount::DOUBLE AS old_amount, b.amount::DOUBLE AS new_amount
FROM ${debt_run_pairs} p
JOIN (SELECT DISTINCT branch_code, installment FROM amounts) i ON i.branch_code = p.branch_code
LEFT JOIN amounts a
    ON a.branch_code = p.branch_code AND a.run_date = p.previous_run AND a.installment IS NOT DISTINCT
    FROM i.installment
LEFT JOIN amounts b
    ON b.branch_code = p.branch_code AND b.run_date = p.run_date AND b.installment IS NOT DISTINCT FROM i.installment
WHERE a.amount IS DISTINCT FROM b.amount
