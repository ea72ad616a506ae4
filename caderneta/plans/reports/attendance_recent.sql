WITH marks AS ${attendance_report}
SELECT Unidade, CodigoAluno, NomeTurma,
       count(*) FILTER (Presente = 'Ausente') AS Ausente_30,
       count(*) FILTER (Presente = 'Justificado') AS Jutif_30,
       count(*) FILTER (Presente = 'Presente') AS Presente_30
FROM marks
WHERE contains(SalaAula, 'Cozinha') AND Presente IS NOT NULL AND CodigoAluno IS NOT NULL AND NomeTurma IS NOT NULL
  AND DataAula >= (SELECT max(DataAula) - 30 FROM marks)
GROUP BY ALL
