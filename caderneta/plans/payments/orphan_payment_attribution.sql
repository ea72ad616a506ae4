WITH people AS (
    SELECT branch_code, codigo_aluno, read_document(documento) AS document, nome FROM payment_detail
    UNION SELECT branch_code, codigo_aluno, read_document(documento), nome FROM attendance
),
orphans AS (
    SELECT *,
           (SELECT list(DISTINCT codigo_aluno) FROM people p
            WHERE codigo_aluno IS NOT NULL AND p.branch_code = l.branch_code
              AND p.document = read_document(l.documento)) AS by_document,
           (SELECT list(DISTINCT codigo_aluno) FROM people p
            WHERE codigo_aluno IS NOT NULL AND p.branch_code = l.branch_code
              AND p.nome = l.nome AND p.nome <> '') AS by_name
    FROM payment_ledger l
    WHERE estado = 'confirmado' AND NOT EXISTS (
        SELECT 1 FROM payment_detail d
        WHERE d.branch_code = l.branch_code AND d.codigo_cobranca IS NOT DISTINCT FROM l.codigo_cobranca
    )
)
SELECT row_id, branch_code, codigo_cobranca, read_number(o.valor)::DOUBLE AS valor,
       CASE WHEN by_document IS NOT NULL THEN 'document' WHEN by_name IS NOT NULL THEN 'name'
            ELSE 'none' END AS matched_by,
       coalesce(len(by_document), len(by_name), 0) AS candidates,
       CASE WHEN candidates = 1 THEN coalesce(by_document, by_name)[1] END AS codigo_aluno
FROM orphans o
