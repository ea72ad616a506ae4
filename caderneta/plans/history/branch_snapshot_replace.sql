SELECT * REPLACE (read_date(s.data_vencimento) AS data_vencimento)
FROM (SELECT * FROM debt_snapshots QUALIFY run_date = max(run_date) OVER (PARTITION BY branch_code)) s
WHERE conceito IS DISTINCT FROM 'Juro'
