-- uses: dated_lines
SELECT transaction_id, transaction_date, account_number, amount, printf('%04d', year(day)) AS year_text
FROM dated_lines
