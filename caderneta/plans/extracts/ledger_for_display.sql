SELECT * RENAME (
    valor_rs AS valor, imputado_rs AS imputado, saldo_rs AS saldo,
    valor AS valor_numero, imputado AS imputado_numero, saldo AS saldo_numero
)
FROM payment_ledger
