"""Student-level plans: account balances, contact lists and identity resolution across student codes."""
