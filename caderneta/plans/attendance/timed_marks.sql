SELECT *, (epoch(TRY_CAST(left(horario_aula, 5) AS TIME)) / 60)::INT AS starts,
       (epoch(TRY_CAST(right(horario_aula, 5) AS TIME)) / 60)::INT AS ends
FROM ${dated_marks}
WHERE regexp_full_match(horario_aula, '([01][0-9]|2[0-3]):[0-5][0-9] - ([01][0-9]|2[0-3]):[0-5][0-9]') AND ends > starts
