SELECT branch_code, read_shift(horario_aula) AS turno, count(*) AS marks FROM attendance GROUP BY ALL
