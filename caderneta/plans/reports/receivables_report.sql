SELECT * FROM ${normalized_receivables} WHERE Conceito IS DISTINCT FROM 'Juro'
