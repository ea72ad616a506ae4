SELECT branch_code, weekday, turno, count(*) AS marks, count(*) FILTER (presente = 'Presente') AS present,
       count(DISTINCT (branch_code, sala_aula, data_aula, horario_aula)) AS lessons,
       count(DISTINCT (branch_code, codigo_aluno)) FILTER (codigo_aluno IS NOT NULL) AS students,
       present / lessons AS present_per_lesson
FROM (SELECT *, isodow(data_aula)::INT AS weekday, read_shift(horario_aula) AS turno FROM ${dated_marks})
WHERE contains(sala_aula, 'Cozinha') AND turno IS NOT NULL
GROUP BY CUBE (branch_code, weekday, turno)
HAVING count(*) > 0
