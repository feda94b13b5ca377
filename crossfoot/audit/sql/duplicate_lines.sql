SELECT
    transaction_id, transaction_date, account_number, amount,
    count(*) AS copies,
    coalesce(sum(amount) - amount, 0) AS excess_amount,
    min(posted_at) AS first_posted_at,
    max(posted_at) AS last_posted_at
FROM journal_entries
GROUP BY transaction_id, transaction_date, account_number, amount
HAVING copies > 1
