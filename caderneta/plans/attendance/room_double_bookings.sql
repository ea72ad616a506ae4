WITH bookings AS (
    SELECT DISTINCT branch_code, sala_aula, data_aula, codigo_turma, horario_aula, starts, ends
    FROM ${timed_marks} WHERE sala_aula <> '' AND codigo_turma <> ''
)
SELECT branch_code, sala_aula, data_aula, a.codigo_turma AS class_a, a.horario_aula AS time_a,
       b.codigo_turma AS class_b, b.horario_aula AS time_b,
       least(a.ends, b.ends) - greatest(a.starts, b.starts) AS overlap_minutes
FROM bookings a JOIN bookings b USING (branch_code, sala_aula, data_aula)
WHERE a.codigo_turma < b.codigo_turma AND overlap_minutes > 0
