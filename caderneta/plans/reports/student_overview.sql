SELECT * REPLACE (
    Qt_Pagamentos::DOUBLE AS Qt_Pagamentos,
    Qt_Parcelas_Vencidas::DOUBLE AS Qt_Parcelas_Vencidas,
    Qt_Parcelas_A_Vencer::DOUBLE AS Qt_Parcelas_A_Vencer
)
FROM (SELECT DISTINCT Unidade, CodigoAluno, Nome FROM ${enrollments_report}) spellings
FULL JOIN ${active_contracts} contracts USING (Unidade, CodigoAluno)
FULL JOIN ${attendance_summary} classes USING (Unidade, CodigoAluno)
FULL JOIN ${paid_summary} paid USING (Unidade, CodigoAluno)
FULL JOIN ${overdue_summary} overdue USING (Unidade, CodigoAluno)
FULL JOIN ${upcoming_summary} upcoming USING (Unidade, CodigoAluno)
