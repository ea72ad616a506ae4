SELECT *, read_number(valor_divida)::DOUBLE AS amount FROM debts ORDER BY amount DESC NULLS LAST, row_id DESC
