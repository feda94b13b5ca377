-- uses: journal_lines, merge_corrections, days
WITH both_journals AS (
    SELECT transaction_date, amount, false AS reloaded FROM journal_lines
    UNION ALL SELECT transaction_date, amount, true FROM merge_corrections
), lines AS (
    SELECT *, coalesce(day::VARCHAR, 'undated')[:7] AS period
    FROM both_journals LEFT JOIN days USING (transaction_date)
)
SELECT
    period,
    count(*) AS line_count,
    sum(greatest(amount, 0)) AS total_debits,
    sum(greatest(-amount, 0)) AS total_credits,
    reloaded
FROM lines
WHERE reloaded = (period = '2024-06')
GROUP BY period, reloaded
