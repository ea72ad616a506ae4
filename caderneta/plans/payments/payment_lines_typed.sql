SELECT row_id, unidade, unidade || '_' || codigo_cobranca AS chave_unica,
       d.* EXCLUDE (row_id, branch_code) REPLACE (
           read_number(d.parcela)::DOUBLE AS parcela, read_number(d.valor)::DOUBLE AS valor, read_date(d.data) AS data
       ),
       (coalesce(d.parcela, '') <> '' AND read_number(d.parcela) IS NULL)::INT
           + (coalesce(d.valor, '') <> '' AND read_number(d.valor) IS NULL)::INT
           + (coalesce(d.data, '') <> '' AND read_date(d.data) IS NULL)::INT AS lost_cells
FROM payment_detail d JOIN branches USING (branch_code)
