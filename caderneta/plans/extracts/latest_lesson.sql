SELECT max(data_aula) AS data_aula FROM ${dated_marks}
