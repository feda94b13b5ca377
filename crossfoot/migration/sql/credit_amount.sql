-- uses: journal_lines
SELECT *, if(amount < 0, -amount, 0) AS credit_amount FROM journal_lines
