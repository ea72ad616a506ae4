WITH first_lines AS (
    SELECT * FROM ${normalized_payment_lines}
    QUALIFY row_number() OVER (PARTITION BY Unidade, CodigoCobranca ORDER BY _pos) = 1
)
SELECT l.CodigoCobranca, l.Nome, l.Documento, l.Valor, l.Imputado, l.Saldo, l.FormaPagamento, l.Conta,
       l.DataPagamento AS DataRegistro, l.Periodo, l.DataVencimento, l.Estado, l.Unidade,
       d.CodigoAluno, d.Matricula, d.Usuario, d.Data AS DataPagamento, d.Curso,
       CASE WHEN d._pos IS NULL THEN 'left_only' ELSE 'both' END AS _merge,
       year(d.Data)::VARCHAR AS Ano, month(d.Data)::VARCHAR AS "Mês", day(d.Data)::VARCHAR AS Dia
FROM ${exact_ledger} l
LEFT JOIN first_lines d ON l.Unidade = d.Unidade AND l.CodigoCobranca IS NOT DISTINCT FROM d.CodigoCobranca
