-- uses: dated_lines, chart_audit
WITH strays AS (
    SELECT
        account_number,
        count(*) AS line_count,
        count(DISTINCT transaction_id) AS transaction_count,
        coalesce(sum(amount), 0) AS net_amount,
        min(day) AS first_date,
        max(day) AS last_date
    FROM dated_lines
    WHERE account_number IS NOT NULL AND NOT is_known
    GROUP BY account_number
)
SELECT s.*, first(c.account_number ORDER BY journal_lines DESC, c.account_number) AS likely_number
FROM strays s LEFT JOIN chart_audit c
    ON length(s.account_number::VARCHAR) = length(c.account_number::VARCHAR)
    AND levenshtein(s.account_number::VARCHAR, c.account_number::VARCHAR) = 1
GROUP BY ALL
