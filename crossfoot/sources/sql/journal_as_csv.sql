SELECT * FROM journal_entries
