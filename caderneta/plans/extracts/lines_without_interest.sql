SELECT * FROM payment_detail WHERE conceito IS DISTINCT FROM 'Juro'
