SELECT Unidade, CodigoAluno, coalesce(c.Contratos_ativos, 0) AS Contratos_ativos,
       coalesce(o.Valor_Vencido, 0) AS Valor_Vencido, coalesce(o.Qt_Parcelas_Vencidas, 0) AS Qt_Parcelas_Vencidas,
       Data_Primeiro_Vencimento
FROM ${active_contracts} c FULL JOIN ${overdue_summary} o USING (Unidade, CodigoAluno)
