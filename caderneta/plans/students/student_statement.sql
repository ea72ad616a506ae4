SELECT branch_code, codigo_aluno, row_number() OVER account AS line_no, kind, row_id, entry_date, conceito,
       e.amount::DOUBLE AS amount,
       (sum(if(kind = 'paid', e.amount, 0)) OVER account)::DOUBLE AS paid_so_far,
       (sum(if(kind = 'paid', 0, e.amount)) OVER account)::DOUBLE AS open_so_far
FROM ${money_entries} e
WHERE codigo_aluno IS NOT NULL AND entry_date IS NOT NULL AND e.amount IS NOT NULL
  AND (kind <> 'upcoming' OR entry_date > DATE '2025-06-30')
WINDOW account AS (
    PARTITION BY branch_code, codigo_aluno
    ORDER BY entry_date, list_position(['paid', 'overdue', 'upcoming'], kind), row_id
)
