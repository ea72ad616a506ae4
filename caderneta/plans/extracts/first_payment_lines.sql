SELECT * FROM payment_detail QUALIFY row_id = min(row_id) OVER (PARTITION BY branch_code, codigo_cobranca)
