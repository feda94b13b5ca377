-- uses: dated_lines
SELECT transaction_id, transaction_date, account_number, amount, is_known FROM dated_lines
