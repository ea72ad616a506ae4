SELECT l.branch_code, l.codigo_cobranca,
       l.row_id AS row_id_adm, l.nome AS nome_adm, l.valor AS valor_adm, l.estado AS estado_adm,
       d.row_id AS row_id_rel, d.nome AS nome_rel, d.valor AS valor_rel, d.estado AS estado_rel
FROM payment_ledger l
LEFT JOIN ${first_payment_lines} d
    ON d.branch_code = l.branch_code AND d.codigo_cobranca IS NOT DISTINCT FROM l.codigo_cobranca
