WITH transactions AS (
    SELECT
        transaction_id,
        list_sort(list((account_number, amount)::VARCHAR)) AS content,
        list_sort(list((account_number, -amount)::VARCHAR)) AS mirror,
        count(*) AS line_count,
        sum(greatest(amount, 0)) AS total_debits
    FROM journal_entries
    WHERE transaction_id IS NOT NULL AND amount <> 0
    GROUP BY transaction_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY content ORDER BY transaction_id) AS k FROM transactions
)
SELECT a.transaction_id AS first_id, b.transaction_id AS second_id, a.line_count, a.total_debits
FROM ranked a JOIN ranked b ON a.mirror = b.content AND a.k = b.k AND a.transaction_id < b.transaction_id
