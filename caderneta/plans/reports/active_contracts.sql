SELECT Unidade, CodigoAluno, count(Matricula) AS Contratos_ativos
FROM ${enrollments_report}
WHERE CodigoAluno IS NOT NULL AND regexp_matches(Estado, '^hab', 'i')
  AND regexp_matches(Curso, 'gastronomia|cozinheiro|confeitaria.pro', 'i')
GROUP BY ALL
