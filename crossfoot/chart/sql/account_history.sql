WITH events AS (
    SELECT account_number, changed_at AS valid_from, account_name, change_type
    FROM account_changes
    QUALIFY row_number() OVER (PARTITION BY account_number, changed_at ORDER BY change_id DESC) = 1
    UNION ALL
    SELECT account_number, NULL, min(account_name), 'open' FROM accounts GROUP BY account_number
)
SELECT
    account_number,
    valid_from,
    lead(valid_from) OVER (PARTITION BY account_number ORDER BY valid_from NULLS FIRST) AS valid_to,
    account_name
FROM events
WHERE account_number IS NOT NULL
QUALIFY change_type <> 'close'
