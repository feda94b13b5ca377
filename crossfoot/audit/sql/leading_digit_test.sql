WITH trials AS (
    SELECT source_system, regexp_extract(amount::VARCHAR, '[1-9]') AS first_digit, unnest(range(1, 10)) AS digit
    FROM journal_entries
    WHERE amount <> 0
), shares AS (
    SELECT
        source_system,
        digit::INT AS digit,
        count(*) FILTER (first_digit = digit::VARCHAR) AS line_count,
        line_count / count(*) AS observed_share,
        log10(1 + 1 / digit) AS expected_share
    FROM trials
    GROUP BY source_system, digit
)
SELECT *, avg(abs(observed_share - expected_share)) OVER (PARTITION BY source_system) AS mean_deviation FROM shares
