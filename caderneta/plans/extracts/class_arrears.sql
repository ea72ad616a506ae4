SELECT *, (
    SELECT count(*) FROM debts d
    WHERE d.branch_code = c.branch_code AND d.turma = c.turma AND conceito IS DISTINCT FROM 'Juro'
) AS overdue
FROM ${class_sizes} c
