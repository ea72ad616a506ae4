SELECT * FROM payment_ledger WHERE estado = 'confirmado'
