-- uses: accepted_records, days, dated_lines
WITH delivered AS (
    SELECT transaction_id, day, account_number, amount FROM accepted_records LEFT JOIN days USING (transaction_date)
), kept AS (
    SELECT transaction_id, day, account_number, amount FROM dated_lines
), tagged AS (
    SELECT 'file' AS tag, * FROM delivered
    UNION ALL SELECT 'stored', * FROM kept
    UNION ALL SELECT 'added', * FROM (FROM delivered EXCEPT ALL FROM kept)
    UNION ALL SELECT 'removed', * FROM (FROM kept EXCEPT ALL FROM delivered)
)
SELECT
    transaction_id,
    CASE
        WHEN NOT bool_or(tag = 'stored') THEN 'new'
        WHEN bool_or(tag IN ('added', 'removed')) THEN 'changed'
        ELSE 'same'
    END AS status,
    count(*) FILTER (tag = 'file') AS file_lines,
    count(*) FILTER (tag = 'stored') AS stored_lines,
    count(*) FILTER (tag = 'added') AS added_lines,
    count(*) FILTER (tag = 'removed') AS removed_lines,
    coalesce(sum(CASE tag WHEN 'file' THEN amount WHEN 'stored' THEN -amount END), 0) AS amount_change
FROM tagged
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING file_lines > 0
