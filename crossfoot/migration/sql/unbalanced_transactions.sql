-- uses: transaction_totals
SELECT transaction_id, total_debits, total_credits, total_debits - total_credits AS difference, line_count
FROM transaction_totals
WHERE NOT is_balanced
