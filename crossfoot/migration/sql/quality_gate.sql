-- uses: named_lines, clean_lines
SELECT
    count(*) AS total_records,
    count(*) FILTER (NOT is_valid) AS invalid_records,
    (SELECT count(*) FROM clean_lines) AS valid_records,
    invalid_records / nullif(total_records, 0) * 100 AS invalid_pct,
    coalesce(invalid_pct <= 5, true) AS passed
FROM named_lines
