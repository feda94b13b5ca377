-- uses: journal_lines
SELECT *, if(amount > 0, amount, 0) AS debit_amount FROM journal_lines
