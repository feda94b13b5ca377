-- uses: postings
SELECT account_number, (row_number() OVER by_size)::INT AS position, transaction_id, transaction_date, amount
FROM postings
WHERE amount <> 0
WINDOW by_size AS (
    PARTITION BY account_number ORDER BY abs(amount) DESC, transaction_date, transaction_id NULLS FIRST, amount
)
QUALIFY position <= 10
