-- uses: transaction_totals
SELECT
    transaction_id,
    total_debits - total_credits AS difference,
    difference::DOUBLE / nullif(greatest(total_debits, total_credits), 0)::DOUBLE * 100 AS difference_pct,
    is_balanced
FROM transaction_totals
