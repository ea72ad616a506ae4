SELECT *
FROM ${last_presence} presences
FULL JOIN ${attendance_totals} totals USING (Unidade, CodigoAluno, NomeTurma)
FULL JOIN ${attendance_recent} recent USING (Unidade, CodigoAluno, NomeTurma)
