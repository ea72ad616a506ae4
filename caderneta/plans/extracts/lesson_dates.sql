SELECT row_id, data_aula, read_date(data_aula) AS lesson_date FROM attendance
