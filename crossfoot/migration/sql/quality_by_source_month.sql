-- uses: named_lines
SELECT
    ['source_month', 'source', 'month', 'total'][1 + grouping(source_system, posting_month)] AS level,
    source_system,
    posting_month,
    count(*) AS total_records,
    count(*) FILTER (NOT in_year) AS bad_date,
    count(*) FILTER (NOT is_known) AS bad_account,
    count(*) FILTER (NOT is_valid) AS invalid_records,
    invalid_records / total_records * 100 AS invalid_pct,
    invalid_pct <= 5 AS passed
FROM (SELECT *, strftime(make_timestamp(epoch_us(posted_at)), '%Y-%m') AS posting_month FROM named_lines)
GROUP BY CUBE (source_system, posting_month)
HAVING count(*) > 0
