-- uses: merge_corrections, accepted_records, upsert_accounts, days
WITH journal AS (
    SELECT * EXCLUDE (revision) FROM merge_corrections
    UNION ALL
    SELECT * FROM accepted_records
    ANTI JOIN journal_entries USING (transaction_id)
    ANTI JOIN journal_corrections USING (transaction_id)
    WHERE transaction_id IS NOT NULL
), lines AS (
    SELECT
        transaction_id, account_name, amount,
        coalesce(year(day) = 2024, false) AND chart.account_number IS NOT NULL AS is_valid,
        sum(coalesce(amount, 0)) OVER (PARTITION BY transaction_id) = 0 AS is_balanced
    FROM journal
    LEFT JOIN days USING (transaction_date)
    LEFT JOIN upsert_accounts chart ON chart.account_number = journal.account_number
)
SELECT
    account_name,
    sum(coalesce(amount, 0)) AS final_balance,
    (SELECT count(*) FROM lines) AS total_records,
    (SELECT count(*) FROM lines WHERE NOT is_valid) AS invalid_records,
    (SELECT count(*) FROM lines WHERE is_valid AND is_balanced) AS valid_records,
    (SELECT count(*) FILTER (NOT is_valid) / count(*) * 100 <= 5 FROM lines) AS passed
FROM lines
WHERE is_valid AND is_balanced AND transaction_id IS NOT NULL
GROUP BY account_name
