SELECT * FROM ${receivables_report} WHERE DataVencimento > (SELECT max(DataVencimento) FROM ${debts_report})
