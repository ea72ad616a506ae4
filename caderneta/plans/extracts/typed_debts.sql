SELECT * REPLACE (
    read_date(d.data_vencimento) AS data_vencimento, read_number(d.parcela)::DOUBLE AS parcela,
    read_number(d.valor_divida)::DOUBLE AS valor_divida, read_number(d.juro)::DOUBLE AS juro,
    read_number(d.total_divida)::DOUBLE AS total_divida
)
FROM debts d
