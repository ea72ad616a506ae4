SELECT * REPLACE (read_date(l.data_pagamento) AS data_pagamento, read_number(l.valor) AS valor)
FROM payment_ledger l
WHERE estado = 'confirmado' AND read_date(l.data_pagamento) IS NOT NULL AND read_number(l.valor) IS NOT NULL
