WITH nets AS (
    SELECT transaction_id, account_number, sum(coalesce(amount, 0)) AS net FROM journal_entries GROUP BY ALL
), balanced AS (
    SELECT *, sum(greatest(net, 0)) OVER (PARTITION BY transaction_id) AS received
    FROM nets
    QUALIFY sum(net) OVER (PARTITION BY transaction_id) = 0
)
SELECT
    s.account_number AS credit_account,
    r.account_number AS debit_account,
    sum(-s.net::DOUBLE * r.net::DOUBLE / r.received::DOUBLE) AS flow_amount,
    count(*) AS transaction_count
FROM balanced s JOIN balanced r USING (transaction_id)
WHERE s.net < 0 AND r.net > 0
GROUP BY ALL
