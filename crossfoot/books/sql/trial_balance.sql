-- uses: dated_lines
WITH balanced AS (
    SELECT * FROM dated_lines
    WHERE transaction_id IS NOT NULL
    QUALIFY sum(coalesce(amount, 0)) OVER (PARTITION BY transaction_id) = 0
), chart AS (
    SELECT account_number, min(account_name) AS account_name FROM accounts GROUP BY account_number
)
SELECT
    account_number,
    account_name,
    coalesce(sum(amount) FILTER (year(day) < 2024), 0) AS opening_balance,
    coalesce(sum(debit_amount) FILTER (in_year), 0) AS total_debits,
    coalesce(sum(credit_amount) FILTER (in_year), 0) AS total_credits,
    opening_balance + total_debits - total_credits AS closing_balance
FROM chart LEFT JOIN balanced USING (account_number)
WHERE account_number IS NOT NULL
GROUP BY account_number, account_name
