SELECT * FROM ${kitchen_marks} WHERE contains(presente, 'Presente') AND codigo_aluno IS NOT NULL
