-- uses: account_summary
WITH cells AS (
    SELECT 1 AS section, 'account_name' AS name, 'final_balance' AS balance
    UNION ALL
    SELECT 2, translate(coalesce(account_name, 'NaN'), chr(13) || chr(10), '  '), final_balance::VARCHAR
    FROM account_summary
)
SELECT
    section,
    lpad(name, (max(length(name)) OVER ())::INT, ' ') || ' '
        || lpad(balance, (max(length(balance)) OVER ())::INT, ' ') AS line
FROM cells
