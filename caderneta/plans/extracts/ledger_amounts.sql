SELECT row_id, valor, read_number(valor)::DOUBLE AS amount FROM payment_ledger WHERE valor IS NULL OR amount IS NOT NULL
