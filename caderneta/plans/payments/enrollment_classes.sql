SELECT branch_code, matricula, nullif(turma, '') AS turma
FROM enrollments
WHERE matricula IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY branch_code, matricula ORDER BY row_id) = 1
