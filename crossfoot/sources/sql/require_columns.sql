-- uses: file_headers, csv_records
WITH required AS (
    SELECT *, ['transaction_id', 'transaction_date', 'account_number', 'amount'] AS names FROM file_headers
), contents AS (
    SELECT file_name, list(line_text ORDER BY line_no) AS content FROM journal_csv GROUP BY file_name
)
SELECT
    file_name,
    coalesce(array_to_string([n FOR n IN names IF NOT list_contains(header, n)], ','), '') AS missing_columns,
    coalesce(array_to_string([n FOR n IN names IF len([h FOR h IN header IF h = n]) > 1], ','), '')
        AS repeated_columns,
    len([h FOR h IN header IF NOT list_contains(names, h)])::INT AS extra_columns,
    len([n FOR n IN names IF len([h FOR h IN header IF h = n]) = 1]) = 4 AS header_ok,
    (SELECT count(*) FROM csv_records r WHERE r.file_name = required.file_name) AS record_count,
    nullif(min(file_name) OVER (PARTITION BY content), file_name) AS copy_of
FROM required JOIN contents USING (file_name)
