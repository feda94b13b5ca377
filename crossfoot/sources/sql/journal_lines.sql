-- The columns of the journal that a migration needs.
SELECT transaction_id, transaction_date, account_number, amount FROM journal_entries
