-- uses: transform_journal, unbalanced_transactions
SELECT *
FROM transform_journal t
ANTI JOIN unbalanced_transactions u ON t.transaction_id IS NOT DISTINCT FROM u.transaction_id
