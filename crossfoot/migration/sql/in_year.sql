-- uses: dated_lines
SELECT transaction_id, transaction_date, account_number, amount, in_year FROM dated_lines
