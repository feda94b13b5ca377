-- uses: named_lines
SELECT
    source_system,
    make_timestamp(epoch_us(posted_at))::DATE AS posting_day,
    count(*) AS total_records,
    count(*) FILTER (NOT is_valid) AS invalid_records,
    invalid_records / total_records * 100 AS invalid_pct,
    invalid_pct > 5 AS alert
FROM named_lines
GROUP BY source_system, posting_day
