WITH cells (feed, branch_code, codigo_aluno, cell) AS (
    SELECT 1, branch_code, codigo_aluno, telefone FROM enrollments
    UNION SELECT 2, branch_code, codigo_aluno, telefone FROM attendance
    UNION SELECT 3, branch_code, codigo_aluno, telefones FROM debts
    UNION SELECT 4, branch_code, codigo_aluno, telefones FROM receivables
),
phones AS (
    SELECT branch_code, codigo_aluno, regexp_replace(piece, '[^0-9]', '', 'g') AS phone,
           count(DISTINCT feed)::INT AS feeds
    FROM (SELECT *, unnest(regexp_split_to_array(cell, '[/,;]')) AS piece FROM cells)
    WHERE codigo_aluno IS NOT NULL AND length(phone) IN (10, 11) AND trim(phone, '0') <> ''
    GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY branch_code, codigo_aluno ORDER BY feeds DESC, phone))::INT AS preference,
       count(*) OVER (PARTITION BY phone) AS shared_by
FROM phones
