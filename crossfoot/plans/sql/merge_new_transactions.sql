-- uses: journal_lines, accepted_records
SELECT *, false AS is_new FROM journal_lines
UNION ALL
SELECT *, true
FROM accepted_records ANTI JOIN journal_lines USING (transaction_id)
WHERE transaction_id IS NOT NULL
