-- uses: transaction_totals
WITH RECURSIVE one_way AS (
    SELECT DISTINCT transaction_id AS a, related_id AS b
    FROM journal_entries
    WHERE transaction_id IS NOT NULL AND related_id IN (SELECT transaction_id FROM journal_entries)
), links AS (
    SELECT a, b FROM one_way UNION SELECT b, a FROM one_way
), reached AS (
    SELECT transaction_id AS origin, transaction_id FROM transaction_totals WHERE transaction_id IS NOT NULL
    UNION
    SELECT origin, b FROM reached JOIN links ON transaction_id = a WHERE b > origin
), groups AS (
    SELECT transaction_id, min(origin) AS group_id FROM reached GROUP BY transaction_id
)
SELECT
    transaction_id,
    group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    bool_and(is_balanced) OVER (PARTITION BY group_id) AS group_balanced
FROM groups JOIN transaction_totals USING (transaction_id)
