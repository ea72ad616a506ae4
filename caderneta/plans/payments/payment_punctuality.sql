WITH delays AS (
    SELECT branch_code, forma_pagamento, (read_date(data_pagamento) - read_date(data_vencimento))::INT AS delay
    FROM payment_ledger
    WHERE estado = 'confirmado' AND forma_pagamento IS NOT NULL AND delay IS NOT NULL
)
SELECT branch_code, forma_pagamento, count(*) AS payments, avg((delay <= 0)::INT) AS on_time_share,
       avg(delay) FILTER (delay > 0) AS mean_late_days,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_delay
FROM delays
GROUP BY branch_code, forma_pagamento
