-- uses: postings
WITH calendar AS (
    SELECT account_number, DATE '2024-01-01' + unnest(range(366))::INT AS transaction_date
    FROM (SELECT DISTINCT account_number FROM postings)
), daily AS (
    SELECT
        account_number,
        transaction_date,
        sum(coalesce(sum(amount), 0)) OVER (PARTITION BY account_number ORDER BY transaction_date) AS balance
    FROM calendar LEFT JOIN postings USING (account_number, transaction_date)
    GROUP BY account_number, transaction_date
)
SELECT
    account_number,
    month(transaction_date)::INT AS month,
    (sign(sum(balance)) * (((200 * abs(sum(balance)))::HUGEINT + count(*)) // (2 * count(*))))::DECIMAL(30, 0)
        * 0.01 AS average_balance,
    min(balance) AS lowest_balance,
    max(balance) AS highest_balance,
    (count(*) FILTER (balance < 0))::INT AS negative_days
FROM daily
GROUP BY account_number, month(transaction_date)
