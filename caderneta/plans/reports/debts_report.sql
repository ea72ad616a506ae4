SELECT * FROM ${normalized_debts} WHERE Conceito IS DISTINCT FROM 'Juro'
