-- uses: journal_lines
WITH highest AS (
    SELECT DISTINCT * FROM journal_corrections QUALIFY revision = max(revision) OVER (PARTITION BY transaction_id)
)
SELECT *, 0 AS revision FROM journal_lines ANTI JOIN journal_corrections USING (transaction_id)
UNION ALL
SELECT transaction_id, transaction_date, account_number, amount, revision FROM highest WHERE NOT is_void
