WITH numbers (feed, row_id, column_name, branch_code, cell) AS (
    SELECT 'payment_ledger', row_id, 'valor', branch_code, valor FROM payment_ledger
    UNION ALL
    SELECT 'debts', row_id, 'valor_divida', branch_code, valor_divida FROM debts WHERE conceito IS DISTINCT FROM 'Juro'
    UNION ALL
    SELECT 'receivables', row_id, unnest(['saldo', 'parcela']), branch_code, unnest([saldo, parcela])
    FROM receivables WHERE conceito IS DISTINCT FROM 'Juro'
)
SELECT *, 'bad_number' AS violation FROM numbers WHERE cell IS NOT NULL AND read_number(cell) IS NULL
UNION ALL
SELECT 'payment_ledger', row_id, 'data_pagamento', branch_code, data_pagamento, 'bad_date'
FROM payment_ledger WHERE data_pagamento <> '' AND read_date(data_pagamento) IS NULL
UNION ALL
SELECT 'attendance', row_id, 'horario_aula', branch_code, horario_aula, 'bad_hour'
FROM attendance WHERE read_shift(horario_aula) IS NULL
