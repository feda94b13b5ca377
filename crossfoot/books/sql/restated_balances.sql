-- uses: days
WITH cutoffs AS (
    SELECT m, if(m = 13, 'infinity', make_timestamptz(2024, 1, 1, 0, 0, 0, 'UTC') + to_months(m::INT)) AS instant
    FROM range(1, 14) months(m)
), revisions AS (
    SELECT DISTINCT * FROM journal_corrections JOIN cutoffs ON posted_at IS NULL OR posted_at < instant
    QUALIFY revision = max(revision) OVER (PARTITION BY m, transaction_id)
), known AS (
    SELECT m, transaction_id, transaction_date, account_number, amount
    FROM journal_entries
    JOIN cutoffs ON posted_at IS NULL OR posted_at < instant
    ANTI JOIN revisions USING (m, transaction_id)
    UNION ALL
    SELECT m, transaction_id, transaction_date, account_number, amount FROM revisions WHERE NOT is_void
), movements AS (
    SELECT account_number, m, month(day) AS dated_in, sum(amount) AS amount
    FROM (FROM known QUALIFY sum(coalesce(amount, 0)) OVER (PARTITION BY m, transaction_id) = 0)
    JOIN days USING (transaction_date)
    WHERE year(day) = 2024
    GROUP BY ALL
)
SELECT
    account_number,
    month::INT AS month,
    coalesce(sum(amount) FILTER (m = month AND dated_in <= month), 0) AS reported_balance,
    coalesce(sum(amount) FILTER (m = 13 AND dated_in <= month), 0) AS restated_balance,
    restated_balance - reported_balance AS restatement
FROM (SELECT account_number, unnest(range(1, 13)) AS month FROM accounts WHERE account_number IS NOT NULL)
LEFT JOIN movements USING (account_number)
GROUP BY account_number, month
