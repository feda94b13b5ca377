-- The column names of each delivered file.
-- uses: split_lines
SELECT file_name, coalesce(fields, []) AS header FROM split_lines WHERE is_header
