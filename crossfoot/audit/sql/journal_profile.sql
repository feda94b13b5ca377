WITH names AS (
    SELECT
        unnest([
            'transaction_id', 'transaction_date', 'account_number', 'amount',
            'posted_at', 'source_system', 'related_id', 'memo'
        ]) AS column_name,
        (SELECT count(*) FROM journal_entries) AS row_count
), counts AS (
    SELECT column_name, text, count(*) AS times
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM journal_entries) ON * INTO NAME column_name VALUE text)
    GROUP BY ALL
)
SELECT
    column_name,
    row_count,
    row_count - coalesce(sum(times), 0)::BIGINT AS null_count,
    count(text) AS distinct_count,
    coalesce(max(times), 0) AS top_count,
    if(is_text, coalesce(sum(times) FILTER (replace(text, ' ', '') = ''), 0), NULL)::BIGINT AS blank_count,
    if(is_text, max(length(text)), NULL)::INT AS max_length
FROM (SELECT *, column_name IN ('transaction_date', 'source_system', 'memo') AS is_text FROM names)
LEFT JOIN counts USING (column_name)
GROUP BY column_name, row_count, is_text
