WITH withdrawals AS (
    SELECT row_id, branch_code, codigo_aluno, read_date(data_baixa) AS day
    FROM enrollments WHERE codigo_aluno IS NOT NULL AND day IS NOT NULL
),
visits AS (
    SELECT DISTINCT branch_code, codigo_aluno, read_date(data_aula) AS day
    FROM attendance WHERE contains(presente, 'Presente') AND day IS NOT NULL
),
payments AS (
    SELECT branch_code, codigo_aluno, read_date(data) AS day, coalesce(sum(read_number(valor)), 0)::DOUBLE AS amount
    FROM payment_detail WHERE estado = 'confirmado' AND day IS NOT NULL GROUP BY ALL
)
SELECT w.row_id, w.branch_code, w.codigo_aluno, w.day AS data_baixa, v.day AS last_presence,
       (w.day - v.day)::INT AS silent_days, p.day AS last_payment, p.amount AS last_amount
FROM withdrawals w
ASOF LEFT JOIN visits v ON v.branch_code = w.branch_code AND v.codigo_aluno = w.codigo_aluno AND v.day <= w.day
ASOF LEFT JOIN payments p ON p.branch_code = w.branch_code AND p.codigo_aluno = w.codigo_aluno AND p.day <= w.day
