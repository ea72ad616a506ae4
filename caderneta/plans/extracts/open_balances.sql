SELECT * FROM ${overdue_summary} overdue FULL JOIN ${upcoming_summary} upcoming USING (Unidade, CodigoAluno)
