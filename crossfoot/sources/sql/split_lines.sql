-- Each delivered line with its fields; null if its quoting is broken.
WITH marked AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header FROM journal_csv
), bare AS (
    SELECT *, if(is_header AND starts_with(line_text, chr(65279)), line_text[2:], line_text) AS text FROM marked
)
SELECT
    file_name, line_no, line_text, is_header,
    CASE WHEN text <> '' AND regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
FROM bare
