SELECT codigo_cobranca AS CodigoCobranca, nome AS Nome, documento AS Documento,
       read_number(l.valor) AS Valor, imputado AS Imputado, saldo AS Saldo,
       forma_pagamento AS FormaPagamento, coalesce(l.conta, 'Recebimentos - PagSeguro') AS Conta,
       read_date(data_pagamento) AS DataPagamento, periodo AS Periodo,
       read_date(data_vencimento) AS DataVencimento, estado AS Estado, unidade AS Unidade,
       unidade || '_' || codigo_cobranca AS chave_unica
FROM payment_ledger l JOIN branches USING (branch_code)
WHERE (l.valor IS NULL OR read_number(l.valor) IS NOT NULL)
  AND (coalesce(data_pagamento, '') = '' OR read_date(data_pagamento) IS NOT NULL)
