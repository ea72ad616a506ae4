SELECT row_id, data_pagamento, read_date(data_pagamento) AS registered_on
FROM payment_ledger
WHERE coalesce(data_pagamento, '') = '' OR registered_on IS NOT NULL
