SELECT Unidade, CodigoAluno, NomeTurma,
       count(*) FILTER (m.Presente = 'Ausente') AS Ausente,
       count(*) FILTER (m.Presente = 'Justificado') AS Justificado,
       count(*) FILTER (m.Presente = 'Presente') AS Presente
FROM ${attendance_report} m
WHERE contains(SalaAula, 'Cozinha') AND m.Presente IS NOT NULL AND CodigoAluno IS NOT NULL AND NomeTurma IS NOT NULL
GROUP BY ALL
