WITH actual AS (
    SELECT Unidade, Curso, count(*) AS withdrawals FROM ${enrollments_report}
    WHERE Curso IS NOT NULL AND Matricula IS NOT NULL AND DataBaixa IS NOT NULL GROUP BY ALL
),
published AS (SELECT Unidade, Curso, sum(Baixas)::BIGINT AS shown FROM ${enrollment_flow} GROUP BY ALL)
SELECT Unidade, Curso, withdrawals, withdrawals - coalesce(shown, 0) AS omitted
FROM actual LEFT JOIN published USING (Unidade, Curso)
