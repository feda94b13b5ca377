-- The UTC day of every readable date text in the journal (also trimmed), its corrections and the delivery.
-- uses: accepted_records
WITH texts AS (
    SELECT transaction_date FROM journal_entries
    UNION SELECT trim(transaction_date, ' ') FROM journal_entries
    UNION SELECT transaction_date FROM journal_corrections
    UNION SELECT transaction_date FROM accepted_records
), parts AS (
    SELECT transaction_date, unnest(regexp_extract(
        transaction_date,
        '^(\d{4}-\d\d-\d\d)(?:[ T]([01]\d|2[0-3]):([0-5]\d)(?::[0-5]\d(?:\.\d+)?)?(?:Z|([+-])(\d\d):([0-5]\d))?)?$',
        ['ymd', 'hh', 'mm', 'sign', 'zone_hh', 'zone_mm']
    ))
    FROM texts
), clocks AS (
    SELECT
        transaction_date,
        try_cast(ymd AS DATE) AS local_day,
        coalesce(try_cast(hh AS INT) * 60 + try_cast(mm AS INT), 0) AS clock,
        coalesce(try_cast(zone_hh AS INT) * 60 + try_cast(zone_mm AS INT), 0) * if(sign = '-', -1, 1) AS ahead
    FROM parts
)
SELECT transaction_date, (local_day + to_minutes(clock - ahead))::DATE AS day
FROM clocks
WHERE year(local_day) >= 1 AND abs(ahead) <= 18 * 60
