SELECT DISTINCT Unidade, CodigoAluno, Nome FROM ${normalized_enrollments}
