SELECT * FROM receivables SEMI JOIN branches USING (branch_code)
