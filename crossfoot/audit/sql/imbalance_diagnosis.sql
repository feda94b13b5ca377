WITH lines AS (
    SELECT
        *,
        sum(amount) OVER (PARTITION BY transaction_id) AS difference,
        count(*) OVER (PARTITION BY transaction_id, account_number, amount) AS copies
    FROM journal_entries
    WHERE transaction_id IS NOT NULL
)
SELECT
    transaction_id,
    difference,
    CASE
        WHEN bool_or(amount IS NULL) THEN 'null_amount'
        WHEN bool_or(copies > 1 AND amount = difference) THEN 'repeated_line'
        WHEN bool_or(difference - amount = amount) THEN 'sign_flip'
        WHEN NOT bool_or(amount > 0) OR NOT bool_or(amount < 0) THEN 'one_sided'
        WHEN abs(difference) <= 0.05 THEN 'rounding'
        WHEN (difference * 100)::HUGEINT % 9 = 0 THEN 'digit_slip'
        ELSE 'other'
    END AS cause
FROM lines
WHERE difference <> 0
GROUP BY transaction_id, difference
