WITH stages AS (
    SELECT branch_code, codigo_aluno, run_date, max(run_date - read_date(data_vencimento)) AS days,
           CASE WHEN days > 90 THEN 4 WHEN days > 60 THEN 3 WHEN days > 30 THEN 2 ELSE 1 END AS stage
    FROM debt_snapshots WHERE codigo_aluno IS NOT NULL AND conceito IS DISTINCT FROM 'Juro'
    GROUP BY branch_code, codigo_aluno, run_date HAVING days > 0
),
moves AS (
    SELECT p.branch_code, p.previous_run AS run_date,
           coalesce(a.stage, 0) AS from_stage, coalesce(b.stage, 0) AS to_stage
    FROM ${debt_run_pairs} p
    JOIN (SELECT DISTINCT branch_code, codigo_aluno FROM stages) s ON s.branch_code = p.branch_code
    LEFT JOIN stages a
        ON a.branch_code = s.branch_code AND a.codigo_aluno = s.codigo_aluno AND a.run_date = p.previous_run
    LEFT JOIN stages b
        ON b.branch_code = s.branch_code AND b.codigo_aluno = s.codigo_aluno AND b.run_date = p.run_date
)
SELECT branch_code, run_date, from_stage, to_stage, count(*) AS students,
       count(*) / sum(count(*)) OVER (PARTITION BY branch_code, run_date, from_stage) AS share
FROM moves
WHERE from_stage + to_stage > 0
GROUP BY branch_code, run_date, from_stage, to_stage
