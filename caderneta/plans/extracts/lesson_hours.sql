SELECT branch_code, horario_aula, count(*) AS marks, TRY_CAST(regexp_extract(horario_aula, '^[0-9]{2}') AS INT) AS hour
FROM attendance
GROUP BY ALL
