SELECT * FROM (
    SELECT branch_code, codigo_aluno, 'paid' AS kind, row_id, read_date(data) AS entry_date, conceito,
           read_number(valor) AS amount
    FROM payment_detail WHERE estado = 'confirmado'
    UNION ALL
    SELECT branch_code, codigo_aluno, 'overdue', row_id, read_date(data_vencimento), conceito, read_number(valor_divida)
    FROM debts
    UNION ALL
    SELECT branch_code, codigo_aluno, 'upcoming', row_id, read_date(data_vencimento), conceito, read_number(saldo)
    FROM receivables
)
WHERE conceito IS DISTINCT FROM 'Juro'
