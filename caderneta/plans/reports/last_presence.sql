WITH marks AS ${attendance_report}
SELECT Unidade, CodigoAluno, NomeTurma, max(DataAula) AS UltimaPresenca,
       (SELECT max(DataAula) FROM marks) AS UltimaFreqLancada
FROM marks
WHERE contains(SalaAula, 'Cozinha') AND contains(Presente, 'Presente')
  AND CodigoAluno IS NOT NULL AND NomeTurma IS NOT NULL
GROUP BY Unidade, CodigoAluno, NomeTurma
