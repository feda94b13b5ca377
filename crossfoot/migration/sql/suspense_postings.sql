-- uses: dated_lines
SELECT
    transaction_id,
    max(day) AS transaction_date,
    greatest(-sum(amount), 0) AS debit_amount,
    greatest(sum(amount), 0) AS credit_amount
FROM dated_lines
WHERE transaction_id IS NOT NULL AND in_year AND is_known
GROUP BY transaction_id
HAVING sum(amount) <> 0
