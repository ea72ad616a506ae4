SELECT *
FROM (SELECT DISTINCT branch_code, codigo_aluno, curso FROM enrollments)
FULL JOIN (
    SELECT branch_code, codigo_aluno, count(*) AS attendance_rows
    FROM attendance WHERE codigo_aluno IS NOT NULL GROUP BY ALL
) USING (branch_code, codigo_aluno)
FULL JOIN (
    SELECT branch_code, codigo_aluno, count(*) AS payment_detail_rows
    FROM payment_detail WHERE codigo_aluno IS NOT NULL GROUP BY ALL
) USING (branch_code, codigo_aluno)
FULL JOIN (
    SELECT branch_code, codigo_aluno, count(*) AS debts_rows
    FROM debts WHERE codigo_aluno IS NOT NULL GROUP BY ALL
) USING (branch_code, codigo_aluno)
FULL JOIN (
    SELECT branch_code, codigo_aluno, count(*) AS receivables_rows
    FROM receivables WHERE codigo_aluno IS NOT NULL GROUP BY ALL
) USING (branch_code, codigo_aluno)
