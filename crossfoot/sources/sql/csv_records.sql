-- The non-empty lines below each header, with the words for a missing value turned into nulls.
-- uses: split_lines, file_headers
SELECT
    file_name, line_no, line_text, header,
    [if(field IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN'), NULL, field) FOR field IN fields] AS fields
FROM split_lines JOIN file_headers USING (file_name)
WHERE NOT is_header AND line_text <> ''
