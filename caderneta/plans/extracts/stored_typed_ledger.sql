SELECT * FROM ${normalized_ledger}
