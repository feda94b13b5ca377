SELECT DISTINCT * FROM journal_entries
