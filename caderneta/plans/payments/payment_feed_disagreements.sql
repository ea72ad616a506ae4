WITH first_lines AS (
    SELECT *, count(DISTINCT codigo_aluno) OVER (PARTITION BY branch_code, codigo_cobranca) AS students
    FROM payment_detail
    QUALIFY row_number() OVER (PARTITION BY branch_code, codigo_cobranca ORDER BY row_id) = 1
)
SELECT l.row_id, branch_code, codigo_cobranca, l.nome AS nome_adm, d.nome AS nome_rel,
       l.forma_pagamento AS forma_pagamento_adm, d.forma_pagamento AS forma_pagamento_rel,
       l.estado AS estado_adm, d.estado AS estado_rel,
       (l.nome IS DISTINCT FROM d.nome)::INT + (l.forma_pagamento IS DISTINCT FROM d.forma_pagamento)::INT
           + (l.estado IS DISTINCT FROM d.estado)::INT AS differing_fields,
       students
FROM payment_ledger l JOIN first_lines d USING (branch_code, codigo_cobranca)
WHERE differing_fields > 0 OR students > 1
