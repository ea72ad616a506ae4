SELECT l.* EXCLUDE (branch_code), unidade AS Unidade
FROM payment_ledger l JOIN branches USING (branch_code)
WHERE row_id IN (SELECT row_id FROM ${strict_rule_violations} WHERE feed = 'payment_ledger')
