SELECT
    account_number,
    count(*) AS chart_rows,
    count(DISTINCT account_name) AS name_count,
    bool_or(replace(coalesce(account_name, ''), ' ', '') = '') AS has_blank_name,
    bool_or(EXISTS (
        SELECT 1 FROM accounts b
        WHERE b.account_name IS NOT DISTINCT FROM a.account_name AND b.account_number <> a.account_number
    )) AS shares_name,
    coalesce(min(lines), 0) AS journal_lines,
    journal_lines * (chart_rows - 1) AS extra_lines
FROM accounts a
LEFT JOIN (SELECT account_number, count(*) AS lines FROM journal_entries GROUP BY ALL) USING (account_number)
WHERE account_number IS NOT NULL
GROUP BY account_number
