-- The named lines of transactions that have an id and balance, chart copies included.
-- uses: named_lines
SELECT * FROM named_lines
WHERE transaction_id IS NOT NULL
QUALIFY sum(coalesce(amount, 0)) OVER (PARTITION BY transaction_id) = 0
