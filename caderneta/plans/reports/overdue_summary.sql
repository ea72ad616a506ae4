SELECT Unidade, CodigoAluno, coalesce(sum(read_number(ValorDivida)), 0)::DOUBLE AS Valor_Vencido,
       count(Parcela) AS Qt_Parcelas_Vencidas, min(DataVencimento) AS Data_Primeiro_Vencimento
FROM ${debts_report}
WHERE CodigoAluno IS NOT NULL
GROUP BY ALL
