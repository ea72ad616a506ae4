SELECT * REPLACE (Valor::DOUBLE AS Valor) FROM ${exact_ledger}
