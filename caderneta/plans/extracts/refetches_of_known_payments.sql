SELECT *, CASE WHEN EXISTS (
    SELECT 1 FROM payment_ledger l
    WHERE l.branch_code = r.branch_code AND l.codigo_cobranca IS NOT DISTINCT FROM r.codigo_cobranca
) THEN 'both' ELSE 'left_only' END AS _merge
FROM ledger_refetches r
