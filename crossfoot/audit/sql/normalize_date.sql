-- uses: dated_lines
SELECT
    transaction_date AS raw_date,
    day AS normalized_date,
    printf('%04d', year(day)) AS year_text,
    in_year,
    count(*) AS line_count
FROM dated_lines
GROUP BY ALL
