-- uses: journal_lines
SELECT j.*, a.account_name
FROM journal_lines j LEFT JOIN accounts a USING (account_number)
WHERE j.transaction_id IN (SELECT transaction_id FROM journal_lines WHERE abs(amount) >= 10000.00)
