-- uses: transaction_totals
WITH ranked AS (
    SELECT
        transaction_id,
        first_date,
        total_debits - total_credits AS difference,
        row_number() OVER (PARTITION BY first_date, total_debits - total_credits ORDER BY transaction_id) AS k
    FROM transaction_totals
    WHERE transaction_id IS NOT NULL
)
SELECT
    d.transaction_id AS debit_heavy_id,
    c.transaction_id AS credit_heavy_id,
    d.first_date AS transaction_date,
    d.difference AS amount
FROM ranked d JOIN ranked c ON d.first_date = c.first_date AND d.difference = -c.difference AND d.k = c.k
WHERE d.difference > 0
