WITH contracts AS (SELECT Unidade, count(*) AS n FROM ${active_contracts} GROUP BY ALL),
received AS (SELECT Unidade, sum(Valor_Pago::DECIMAL(28, 6)) AS amount FROM ${paid_summary} GROUP BY ALL),
owed AS (
    SELECT Unidade, sum(Valor_Vencido::DECIMAL(28, 6)) AS amount, count(*) FILTER (Valor_Vencido > 0) AS n
    FROM ${overdue_summary} GROUP BY ALL
),
coming AS (SELECT Unidade, sum(Valor_a_Pagar::DECIMAL(28, 6)) AS amount FROM ${upcoming_summary} GROUP BY ALL),
presence AS (
    SELECT Unidade, sum(Presente_30) / nullif(sum(Presente_30 + Ausente_30 + Jutif_30), 0) AS recent_presence
    FROM ${attendance_summary} GROUP BY ALL
)
SELECT b.unidade AS Unidade, coalesce(contracts.n, 0) AS active_students, coalesce(owed.n, 0) AS debtors,
       coalesce(received.amount, 0)::DOUBLE AS paid, coalesce(owed.amount, 0)::DOUBLE AS overdue,
       coalesce(coming.amount, 0)::DOUBLE AS upcoming, recent_presence,
       (rank() OVER (ORDER BY coalesce(received.amount, 0) DESC))::INT AS paid_rank
FROM branches b
LEFT JOIN contracts USING (unidade) LEFT JOIN received USING (unidade) LEFT JOIN owed USING (unidade)
LEFT JOIN coming USING (unidade) LEFT JOIN presence USING (unidade)
