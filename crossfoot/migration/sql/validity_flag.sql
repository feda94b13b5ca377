-- uses: named_lines
SELECT transaction_id, transaction_date, account_number, amount, is_valid::INT AS is_valid_transaction
FROM named_lines
