-- uses: trial_balance
WITH balances AS (
    SELECT account_number, account_name, closing_balance AS amount FROM trial_balance
    UNION ALL SELECT NULL, NULL, -sum(closing_balance) FROM trial_balance
)
SELECT
    DATE '2025-01-01' AS transaction_date,
    account_number,
    account_name,
    greatest(amount, 0) AS debit_amount,
    greatest(-amount, 0) AS credit_amount
FROM balances
WHERE amount <> 0
