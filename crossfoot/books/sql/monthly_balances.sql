-- uses: postings
SELECT
    account_number,
    m::INT AS month,
    count(*) FILTER (month(transaction_date) = m) AS line_count,
    coalesce(sum(amount) FILTER (month(transaction_date) < m), 0) AS opening_balance,
    coalesce(sum(amount) FILTER (month(transaction_date) = m AND amount > 0), 0) AS total_debits,
    coalesce(sum(-amount) FILTER (month(transaction_date) = m AND amount < 0), 0) AS total_credits,
    coalesce(sum(amount) FILTER (month(transaction_date) <= m), 0) AS closing_balance
FROM (SELECT *, unnest(range(1, 13)) AS m FROM postings)
GROUP BY account_number, m
