WITH visits AS (
    SELECT branch_code, codigo_aluno, data_aula, count(*) AS marks
    FROM ${dated_marks} WHERE codigo_aluno IS NOT NULL AND contains(presente, 'Presente') GROUP BY ALL
),
periods AS (
    SELECT branch_code, codigo_aluno, read_date(data_matricula) AS joined, read_date(data_baixa) AS withdrew
    FROM enrollments WHERE joined IS NOT NULL
)
SELECT branch_code, codigo_aluno, data_aula,
       CASE WHEN count(joined) = 0 THEN 'never_enrolled' WHEN min(joined) > data_aula THEN 'before_enrollment'
            ELSE 'after_withdrawal' END AS reason,
       marks
FROM visits LEFT JOIN periods USING (branch_code, codigo_aluno)
GROUP BY branch_code, codigo_aluno, data_aula, marks
HAVING count(*) FILTER (data_aula BETWEEN joined AND coalesce(withdrew, data_aula)) = 0
