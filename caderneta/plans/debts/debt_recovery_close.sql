WITH totals AS (
    SELECT branch_code, run_date, sum(read_number(valor_divida)) AS total
    FROM debt_snapshots
    WHERE codigo_aluno IS NOT NULL AND read_date(data_vencimento) IS NOT NULL AND conceito IS DISTINCT FROM 'Juro'
    GROUP BY ALL
),
changes AS (
    SELECT branch_code, run_date, change, old_amount::DECIMAL(28, 6) AS old, new_amount::DECIMAL(28, 6) AS new,
           EXISTS (
               SELECT 1 FROM payment_detail d
               WHERE d.branch_code = c.branch_code AND d.codigo_aluno = c.codigo_aluno
                 AND d.curso IS NOT DISTINCT FROM c.curso AND d.parcela IS NOT DISTINCT FROM c.parcela
                 AND d.estado = 'confirmado' AND d.conceito IS DISTINCT FROM 'Juro'
                 AND read_date(d.data) BETWEEN c.previous_run AND c.run_date
           ) AS paid
    FROM ${debt_snapshot_changes} c
)
SELECT p.branch_code, p.run_date, p.previous_run,
       coalesce(any_value(a.total), 0)::DOUBLE AS opening,
       coalesce(sum(new) FILTER (change = 'new'), 0)::DOUBLE AS new_debt,
       coalesce(sum(new - old), 0)::DOUBLE AS adjusted,
       coalesce(sum(old) FILTER (change = 'cleared' AND paid), 0)::DOUBLE AS recovered,
       coalesce(sum(old) FILTER (change = 'cleared' AND NOT paid), 0)::DOUBLE AS unexplained,
       coalesce(any_value(b.total), 0)::DOUBLE AS closing,
       count(*) FILTER (change = 'cleared' AND NOT paid) AS unexplained_installments
FROM ${debt_run_pairs} p
LEFT JOIN totals a ON a.branch_code = p.branch_code AND a.run_date = p.previous_run
LEFT JOIN totals b ON b.branch_code = p.branch_code AND b.run_date = p.run_date
LEFT JOIN changes c ON c.branch_code = p.branch_code AND c.run_date = p.run_date
GROUP BY ALL
