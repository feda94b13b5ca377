-- uses: dated_lines, coerce_datetime, upsert_accounts
SELECT
    transaction_id,
    l.transaction_date AS raw_date,
    coalesce(day, recovered_date) AS transaction_date,
    l.account_number,
    account_name,
    amount,
    coalesce(year(coalesce(day, recovered_date)) = 2024, false) AND u.account_number IS NOT NULL AS released
FROM dated_lines l
LEFT JOIN coerce_datetime c ON l.transaction_date = c.raw_date
LEFT JOIN upsert_accounts u ON l.account_number = u.account_number
WHERE NOT (in_year AND is_known)
