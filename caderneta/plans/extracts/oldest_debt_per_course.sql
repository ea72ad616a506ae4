SELECT branch_code, curso, min(read_date(data_vencimento)) AS oldest_due FROM debts WHERE curso IS NOT NULL GROUP BY ALL
