SELECT
    transaction_id,
    sum(greatest(amount, 0)) AS total_debits,
    sum(greatest(-amount, 0)) AS total_credits,
    count(*) AS line_count,
    max(posted_at) AS last_posted_at
FROM journal_entries
GROUP BY transaction_id
HAVING sum(amount) <> 0
