-- uses: journal_lines
SELECT *, CASE sign(amount) WHEN 1 THEN 'debit' WHEN -1 THEN 'credit' ELSE 'neither' END AS side
FROM journal_lines
