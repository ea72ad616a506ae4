SELECT * REPLACE (read_date(a.data_aula) AS data_aula) FROM attendance a WHERE read_date(a.data_aula) IS NOT NULL
