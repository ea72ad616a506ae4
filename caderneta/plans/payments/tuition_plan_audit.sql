WITH facts AS (
    SELECT branch_code, codigo_aluno, turma, conceito, read_number(parcela) AS number, 'paid' AS kind, codigo_cobranca
    FROM payment_detail JOIN ${enrollment_classes} USING (branch_code, matricula) WHERE estado = 'confirmado'
    UNION ALL SELECT branch_code, codigo_aluno, turma, conceito, read_number(parcela), 'overdue', NULL FROM debts
    UNION ALL SELECT branch_code, codigo_aluno, turma, conceito, read_number(parcela), 'expected', NULL FROM receivables
),
installments AS (
    SELECT branch_code, codigo_aluno, turma, number::BIGINT AS parcela,
           count(*) FILTER (kind = 'paid') AS payments, max(kind) FILTER (kind <> 'paid') AS open_as
    FROM (SELECT DISTINCT * FROM facts)
    WHERE conceito = 'Mensalidade' AND codigo_aluno IS NOT NULL AND turma <> '' AND number > 0 AND number % 1 = 0
    GROUP BY ALL
),
spaced AS (
    SELECT *, parcela - 1 - lag(parcela, 1, 0) OVER (PARTITION BY branch_code, codigo_aluno, turma ORDER BY parcela)
           AS skipped_before
    FROM installments
)
SELECT *, CASE WHEN payments > 0 AND open_as IS NOT NULL THEN 'paid_and_open' WHEN payments > 1 THEN 'paid_twice'
               WHEN skipped_before > 0 THEN 'after_gap' ELSE 'ok' END AS finding
FROM spaced
