SELECT r.* EXCLUDE (branch_code), unidade AS Unidade FROM ledger_refetches r JOIN branches USING (branch_code)
