SELECT Unidade, CodigoAluno, coalesce(sum(Valor), 0)::DOUBLE AS Valor_Pago,
       count(CodigoCobranca) AS Qt_Pagamentos, max(DataPagamento) AS Data_Ultimo_Pago
FROM ${exact_payments}
WHERE Estado = 'confirmado' AND CodigoAluno IS NOT NULL
GROUP BY ALL
