-- uses: transaction_totals
SELECT transaction_id, total_debits, total_credits FROM transaction_totals WHERE is_balanced
