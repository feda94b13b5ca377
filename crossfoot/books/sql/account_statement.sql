-- uses: postings
SELECT
    account_number, row_number() OVER so_far AS position, transaction_date, transaction_id, amount,
    sum(amount) OVER so_far AS running_balance
FROM postings
WINDOW so_far AS (
    PARTITION BY account_number
    ORDER BY transaction_date, transaction_id NULLS FIRST, amount
    ROWS UNBOUNDED PRECEDING
)
