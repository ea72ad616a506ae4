WITH entries AS ${money_entries},
totals AS (
    SELECT branch_code, codigo_aluno, coalesce(sum(amount) FILTER (kind = 'paid'), 0)::DOUBLE AS paid,
           coalesce(sum(amount) FILTER (kind = 'overdue'), 0)::DOUBLE AS overdue,
           coalesce(sum(amount) FILTER (kind = 'upcoming'), 0)::DOUBLE AS upcoming,
           coalesce(sum(amount), 0)::DOUBLE AS total
    FROM entries e
    WHERE codigo_aluno IS NOT NULL AND (
        kind <> 'upcoming'
        OR entry_date > (
            SELECT max(entry_date) FROM entries d WHERE d.kind = 'overdue' AND d.branch_code = e.branch_code
        )
    )
    GROUP BY ALL
)
SELECT *, overdue / nullif(total, 0) AS overdue_share FROM totals
