"""Accounts receivable: overdue debt, expected installments and transitions between arrears stages."""
