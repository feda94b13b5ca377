-- uses: counted_lines
SELECT
    transaction_id,
    count(*) FILTER (is_valid) AS valid_lines,
    count(*) FILTER (NOT is_valid) AS invalid_lines,
    coalesce(sum(amount) FILTER (is_valid), 0) AS leaked_amount
FROM counted_lines
GROUP BY transaction_id
HAVING count(DISTINCT is_valid) = 2
