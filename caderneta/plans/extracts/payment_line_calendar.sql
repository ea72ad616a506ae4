SELECT row_id, read_date(data) AS paid_on,
       year(paid_on)::VARCHAR AS Ano, month(paid_on)::VARCHAR AS "Mês", day(paid_on)::VARCHAR AS Dia
FROM payment_detail
