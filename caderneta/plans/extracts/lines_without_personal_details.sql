SELECT * EXCLUDE (nome, email, documento, endereco, bairro, cep) FROM payment_detail
