SELECT branch_code, turma, count(matricula) AS enrollments FROM enrollments WHERE turma IS NOT NULL GROUP BY ALL
