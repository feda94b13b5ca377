-- uses: dated_lines, account_history
SELECT
    transaction_id, day AS transaction_date, l.account_number, account_name, debit_amount, credit_amount,
    (in_year AND h.account_number IS NOT NULL)::INT AS is_valid_transaction,
    posted_at
FROM dated_lines l LEFT JOIN account_history h
    ON l.account_number = h.account_number
    AND posted_at >= coalesce(valid_from, '-infinity')
    AND posted_at < coalesce(valid_to, 'infinity')
