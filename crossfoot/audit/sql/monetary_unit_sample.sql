-- uses: clean_lines
WITH debits AS (
    SELECT
        sum(debit_amount) OVER (
            ORDER BY transaction_date, transaction_id NULLS FIRST, account_number, debit_amount
            ROWS UNBOUNDED PRECEDING
        ) AS cumulative_amount,
        transaction_date, transaction_id, account_number, debit_amount
    FROM clean_lines
    WHERE debit_amount > 0
)
SELECT
    *,
    (floor(cumulative_amount + 25000)::HUGEINT // 50000
        - floor(cumulative_amount - debit_amount + 25000)::HUGEINT // 50000)::BIGINT AS hits
FROM debits
WHERE hits > 0
