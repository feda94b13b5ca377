"""Chart of accounts: change history, renumbering, hierarchy and data quality checks."""
