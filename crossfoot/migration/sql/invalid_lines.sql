-- uses: named_lines
SELECT
    transaction_id, day AS transaction_date, account_number, account_name, debit_amount, credit_amount,
    n.transaction_date AS raw_date,
    CASE
        WHEN n.transaction_date IS NULL THEN 'missing'
        WHEN day IS NULL THEN 'unreadable'
        WHEN NOT in_year THEN 'wrong_year'
    END AS date_problem,
    CASE WHEN account_number IS NULL THEN 'missing' WHEN NOT is_known THEN 'unknown' END AS account_problem
FROM named_lines n
WHERE NOT is_valid
