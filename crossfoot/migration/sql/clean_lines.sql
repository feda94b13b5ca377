-- uses: valid_ledger_lines, unbalanced_transactions
SELECT *
FROM valid_ledger_lines v ANTI JOIN unbalanced_transactions u ON v.transaction_id IS NOT DISTINCT FROM u.transaction_id
