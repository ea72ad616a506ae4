WITH report AS ${enrollments_report},
joined AS (
    SELECT DataMatricula AS Data, Unidade, Curso, count(Matricula) AS Matriculas
    FROM report WHERE DataMatricula IS NOT NULL AND Curso IS NOT NULL GROUP BY ALL
),
withdrew AS (SELECT DataBaixa AS Data, Unidade, Curso, count(Matricula) AS withdrawals FROM report GROUP BY ALL)
SELECT Data, Unidade, Curso, Matriculas, coalesce(withdrawals, 0) AS Baixas, Matriculas - Baixas AS AlunosAtivos
FROM joined LEFT JOIN withdrew USING (Data, Unidade, Curso)
