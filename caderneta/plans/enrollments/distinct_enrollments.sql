SELECT row_id, branch_code, codigo_aluno, curso, read_date(data_matricula) AS joined, read_date(data_baixa) AS withdrew
FROM enrollments
WHERE matricula IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY branch_code, matricula)
