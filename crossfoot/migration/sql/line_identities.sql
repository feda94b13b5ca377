-- uses: transform_journal
SELECT transaction_id, transaction_date, account_number, account_name FROM transform_journal
