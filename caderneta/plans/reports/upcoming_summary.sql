WITH upcoming AS (
    SELECT Unidade, CodigoAluno, DataVencimento, read_number(Saldo) AS amount, read_number(Parcela) AS installment,
           count(*) OVER (PARTITION BY Unidade, CodigoAluno, amount) AS frequency
    FROM ${receivables_report}
    WHERE CodigoAluno IS NOT NULL AND DataVencimento > (SELECT max(DataVencimento) FROM ${debts_report})
)
SELECT Unidade, CodigoAluno, coalesce(sum(amount), 0)::DOUBLE AS Valor_a_Pagar,
       first(amount ORDER BY amount IS NULL, frequency DESC, amount)::DOUBLE AS Parcela_Contrato,
       count(installment) AS Qt_Parcelas_A_Vencer, max(installment)::DOUBLE AS Qt_Total_Parcelas,
       min(DataVencimento) AS Data_Proximo_Vencimento
FROM upcoming
GROUP BY Unidade, CodigoAluno
