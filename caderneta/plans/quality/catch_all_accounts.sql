WITH accounts AS (
    SELECT 'attendance' AS feed, branch_code, codigo_aluno, count(*) AS estimated_rows FROM attendance GROUP BY ALL
    UNION ALL
    SELECT 'payment_detail', branch_code, codigo_aluno, count(*) FROM payment_detail GROUP BY ALL
)
SELECT *, (sum(estimated_rows) OVER (PARTITION BY feed))::BIGINT AS feed_rows
FROM accounts
WHERE codigo_aluno IS NOT NULL
QUALIFY estimated_rows * 100 >= feed_rows
