SELECT *, read_date(data) AS paid_on FROM payment_detail WHERE paid_on BETWEEN DATE '2000-04-01' AND DATE '2030-04-01'
