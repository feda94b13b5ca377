-- uses: dated_lines
SELECT
    transaction_id,
    count(*) AS line_count,
    count(DISTINCT account_number) AS account_count,
    min(day) AS first_date,
    max(day) AS last_date,
    sum(debit_amount) AS total_debits,
    sum(credit_amount) AS total_credits,
    total_debits = total_credits AS is_balanced,
    count(*) FILTER (NOT (in_year AND is_known)) AS invalid_lines
FROM dated_lines
GROUP BY transaction_id
