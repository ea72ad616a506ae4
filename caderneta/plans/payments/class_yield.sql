WITH facts AS (
    SELECT branch_code, turma, codigo_aluno, read_number(valor) AS amount, NULL::DATE AS day
    FROM payment_detail LEFT JOIN ${enrollment_classes} USING (branch_code, matricula)
    WHERE estado = 'confirmado' AND read_number(valor) IS NOT NULL
    UNION ALL
    SELECT branch_code, nome_turma, codigo_aluno, NULL, read_date(data_aula)
    FROM attendance
    WHERE nome_turma <> '' AND read_date(data_aula) IS NOT NULL
)
SELECT branch_code, turma, coalesce(sum(amount), 0)::DOUBLE AS revenue,
       count(DISTINCT codigo_aluno) FILTER (amount IS NOT NULL) AS payers,
       count(DISTINCT day) AS lesson_days,
       count(DISTINCT codigo_aluno) - payers AS unpaid_students,
       revenue / nullif(lesson_days, 0) AS revenue_per_day
FROM facts
GROUP BY branch_code, turma
