WITH usual AS (
    SELECT
        account_number,
        list_sort(list(abs(amount)))[ceil(0.5 * count(*))::INT] AS median_amount,
        list_sort(list(abs(amount)))[ceil(0.95 * count(*))::INT] AS p95_amount
    FROM journal_entries
    WHERE amount <> 0
    GROUP BY account_number
    HAVING count(*) >= 20
)
SELECT transaction_id, account_number, amount, median_amount, p95_amount
FROM journal_entries JOIN usual USING (account_number)
WHERE abs(amount) > 10 * p95_amount::DECIMAL(28, 2)
