-- uses: journal_lines
SELECT * FROM journal_lines LEFT JOIN accounts USING (account_number)
