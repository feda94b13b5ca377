-- uses: journal_lines, accepted_records
SELECT * FROM journal_lines UNION ALL SELECT * FROM accepted_records
