SELECT row_id, conta, coalesce(conta, 'Recebimentos - PagSeguro') AS booked_to FROM payment_ledger
