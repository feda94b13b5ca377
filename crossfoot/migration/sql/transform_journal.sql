-- uses: named_lines
SELECT
    transaction_id, day AS transaction_date, account_number, account_name, debit_amount, credit_amount,
    is_valid::INT AS is_valid_transaction
FROM named_lines
