WITH overdue AS (SELECT *, read_date(data_vencimento) AS due FROM debts WHERE conceito IS DISTINCT FROM 'Juro'),
expected AS (SELECT *, read_date(data_vencimento) AS due FROM receivables WHERE conceito IS DISTINCT FROM 'Juro'),
counted AS (
    SELECT row_id FROM expected WHERE codigo_aluno IS NOT NULL AND due > (SELECT max(due) FROM overdue)
    UNION
    SELECT r.row_id FROM expected r JOIN overdue d USING (branch_code, codigo_aluno)
    WHERE r.curso IS NOT DISTINCT FROM d.curso AND r.parcela IS NOT DISTINCT FROM d.parcela
      AND r.due IS NOT DISTINCT FROM d.due
)
SELECT row_id, branch_code, codigo_aluno, curso, parcela, due AS data_vencimento, read_number(r.saldo)::DOUBLE AS saldo,
       CASE WHEN codigo_aluno IS NULL THEN 'no_student' WHEN due IS NULL THEN 'no_date'
            ELSE 'not_in_debts' END AS reason
FROM expected r ANTI JOIN counted USING (row_id)
