SELECT (4 - bit_count(grouping(branch_code, pay_year, pay_month, forma_pagamento)))::INT AS depth,
       branch_code, pay_year, pay_month, forma_pagamento, count(*) AS payments, sum(valor)::DOUBLE AS amount,
       amount / payments AS mean_amount
FROM (SELECT *, year(data_pagamento)::INT AS pay_year, month(data_pagamento)::INT AS pay_month FROM ${takings})
GROUP BY ROLLUP (branch_code, pay_year, pay_month, forma_pagamento)
HAVING count(*) > 0
