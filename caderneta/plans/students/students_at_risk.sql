WITH presence AS (
    SELECT Unidade, CodigoAluno, max(UltimaPresenca) AS last_presence,
           ((SELECT max(DataAula) FROM ${attendance_report}) - max(UltimaPresenca))::INT AS days_away, true AS has_marks
    FROM ${attendance_summary} GROUP BY Unidade, CodigoAluno
),
judged AS (
    SELECT *, days_away > 30 OR (has_marks AND last_presence IS NULL) AS is_absent,
           Qt_Parcelas_Vencidas >= 2 AS is_behind
    FROM ${active_contracts} contracts
    LEFT JOIN presence USING (Unidade, CodigoAluno)
    LEFT JOIN ${overdue_summary} overdue USING (Unidade, CodigoAluno)
)
SELECT Unidade, CodigoAluno, Contratos_ativos, last_presence, days_away, coalesce(j.Valor_Vencido, 0) AS Valor_Vencido,
       coalesce(j.Qt_Parcelas_Vencidas, 0) AS Qt_Parcelas_Vencidas,
       CASE WHEN is_absent AND is_behind THEN 'both' WHEN is_absent THEN 'absent' ELSE 'behind' END AS reason
FROM judged j
WHERE is_absent OR is_behind
