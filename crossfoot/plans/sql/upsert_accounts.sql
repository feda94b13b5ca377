WITH deciding AS (
    SELECT * FROM account_changes
    WHERE account_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_number ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT account_number, account_name, change_id AS last_change_id FROM deciding WHERE change_type <> 'close'
UNION ALL
SELECT account_number, min(account_name), NULL
FROM accounts ANTI JOIN deciding USING (account_number)
WHERE account_number IS NOT NULL
GROUP BY account_number
