-- uses: dated_lines, days
WITH unread AS (
    SELECT transaction_date AS raw_date, trim(transaction_date, ' ') AS text, count(*) AS line_count
    FROM dated_lines
    WHERE transaction_date IS NOT NULL AND day IS NULL
    GROUP BY ALL
), attempts AS (
    SELECT *, unnest([
        {preference: 1, form: 'iso', shape: '.*', reading: day::TIMESTAMP},
        (2, 'yyyy-M-d', '\d{4}-\d\d?-\d\d?', try_strptime(text, '%Y-%m-%d')),
        (3, 'yyyy/M/d', '\d{4}/\d\d?/\d\d?', try_strptime(text, '%Y/%m/%d')),
        (4, 'M/d/yyyy', '\d\d?/\d\d?/\d{4}', try_strptime(text, '%m/%d/%Y')),
        (5, 'd/M/yyyy', '\d\d?/\d\d?/\d{4}', try_strptime(text, '%d/%m/%Y')),
        (6, 'd.M.yyyy', '\d\d?\.\d\d?\.\d{4}', try_strptime(text, '%d.%m.%Y')),
        (7, 'yyyyMMdd', '\d{8}', try_strptime(text, '%Y%m%d')),
        (8, 'd-MMM-yyyy', '\d\d?-[A-Za-z]{3}-\d{4}', try_strptime(text, '%d-%b-%Y'))
    ], recursive := true)
    FROM unread LEFT JOIN days ON text = transaction_date
)
SELECT
    raw_date,
    (arg_min(reading, preference) FILTER (fits))::DATE AS recovered_date,
    arg_min(form, preference) FILTER (fits) AS matched_form,
    line_count
FROM (SELECT *, regexp_full_match(text, shape) AND year(reading) >= 1 AS fits FROM attempts)
GROUP BY raw_date, line_count
