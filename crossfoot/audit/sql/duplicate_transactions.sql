-- uses: dated_lines
WITH transactions AS (
    SELECT
        transaction_id,
        list_sort(list((day, account_number, amount)::VARCHAR)) AS content,
        count(*) AS line_count,
        sum(debit_amount) AS total_debits
    FROM dated_lines
    WHERE transaction_id IS NOT NULL
    GROUP BY transaction_id
)
SELECT
    transaction_id,
    min(transaction_id) OVER (PARTITION BY content) AS original_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    line_count,
    total_debits
FROM transactions
QUALIFY transaction_id <> original_id
