-- uses: journal_lines
SELECT *, abs(amount) AS magnitude FROM journal_lines
