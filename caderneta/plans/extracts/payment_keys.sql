SELECT row_id, unidade || '_' || codigo_cobranca AS chave_unica FROM payment_ledger JOIN branches USING (branch_code)
