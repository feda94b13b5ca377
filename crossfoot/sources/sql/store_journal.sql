-- uses: journal_lines
SELECT * FROM journal_lines
