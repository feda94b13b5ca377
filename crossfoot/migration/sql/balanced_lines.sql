-- uses: journal_lines, counted_lines
SELECT * FROM journal_lines SEMI JOIN counted_lines USING (transaction_id)
