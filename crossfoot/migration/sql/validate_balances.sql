-- uses: unbalanced_transactions
SELECT transaction_id, total_debits, total_credits
FROM unbalanced_transactions
ORDER BY transaction_id NULLS FIRST
LIMIT 10
