-- uses: file_headers, csv_records
WITH named AS (
    SELECT file_name, generate_subscripts(header, 1)::INT AS position, unnest(header) AS column_name
    FROM file_headers
), cells AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS cell, line_no
    FROM csv_records
    WHERE len(fields) = len(header)
)
SELECT
    file_name, position, column_name,
    CASE
        WHEN count(cell) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+'))
            AND count(try_cast(cell AS BIGINT)) = count(cell) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS value_count,
    count(line_no) - count(cell) AS null_count
FROM named LEFT JOIN cells USING (file_name, position)
GROUP BY file_name, position, column_name
