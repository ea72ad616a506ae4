SELECT * EXCLUDE (cells), cells[1] AS codigo_aluno, cells[2] AS nome, cells[3] AS documento, cells[4] AS telefone,
       cells[5] AS disciplina, cells[6] AS codigo_turma, cells[7] AS codigo_ciclo, cells[8] AS nome_turma,
       cells[9] AS data_aula, cells[10] AS horario_aula, cells[11] AS sala_aula, cells[12] AS professor,
       cells[13] AS presente
FROM ${scan_report_pages}
WHERE feed = 'attendance'
