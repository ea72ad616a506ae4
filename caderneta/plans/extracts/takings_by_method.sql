SELECT branch_code, forma_pagamento, coalesce(sum(read_number(valor)), 0)::DOUBLE AS amount
FROM payment_ledger
WHERE estado = 'confirmado' AND forma_pagamento IS NOT NULL
GROUP BY ALL
