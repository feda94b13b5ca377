-- uses: account_summary, merge_corrections, days
WITH balanced AS (
    SELECT m.*, a.account_name, a.account_number IS NOT NULL AS is_known
    FROM merge_corrections m LEFT JOIN accounts a ON m.account_number = a.account_number
    WHERE transaction_id IS NOT NULL
    QUALIFY sum(coalesce(amount, 0)) OVER (PARTITION BY transaction_id) = 0
), corrected AS (
    SELECT account_name, sum(coalesce(amount, 0)) AS final_balance
    FROM balanced JOIN days USING (transaction_date)
    WHERE is_known AND year(day) = 2024
    GROUP BY account_name
)
SELECT
    coalesce(o.account_name, n.account_name) AS account_name,
    o.final_balance AS old_balance,
    n.final_balance AS new_balance,
    coalesce(n.final_balance, 0) - coalesce(o.final_balance, 0) AS balance_change
FROM account_summary o FULL JOIN corrected n ON o.account_name IS NOT DISTINCT FROM n.account_name
