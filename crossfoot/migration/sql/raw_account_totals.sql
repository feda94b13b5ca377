-- uses: dated_lines
SELECT account_number, sum(debit_amount) AS total_debits, sum(credit_amount) AS total_credits
FROM dated_lines
GROUP BY account_number
