WITH monthly AS (
    SELECT branch_code, curso, date_trunc('month', read_date(data))::DATE AS month, sum(read_number(valor)) AS revenue,
           coalesce(sum(read_number(valor)) FILTER (conceito = 'Juro'), 0) AS interest
    FROM payment_detail
    WHERE estado = 'confirmado' AND curso IS NOT NULL AND read_date(data) IS NOT NULL AND read_number(valor) IS NOT NULL
    GROUP BY ALL
)
SELECT m.branch_code, m.curso, m.month, m.revenue::DOUBLE AS revenue, m.interest::DOUBLE AS interest,
       m.revenue::DOUBLE / nullif(sum(m.revenue) OVER (PARTITION BY m.branch_code, m.month), 0) AS branch_share,
       p.revenue::DOUBLE AS prior_revenue,
       CASE WHEN p.revenue > 0 THEN m.revenue::DOUBLE / p.revenue END AS growth_factor
FROM monthly m
LEFT JOIN monthly p ON p.branch_code = m.branch_code AND p.curso = m.curso AND p.month + INTERVAL 1 YEAR = m.month
