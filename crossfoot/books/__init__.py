"""Financial reports on the migrated ledger: trial balance, statements, balances over time, and account flows."""
