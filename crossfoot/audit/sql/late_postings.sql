-- uses: dated_lines
WITH lines AS (
    SELECT *, make_timestamp(epoch_us(posted_at))::DATE AS posted_on FROM dated_lines
    WHERE in_year AND posted_at IS NOT NULL
), lags AS (
    SELECT *, (posted_on - day)::INT AS lag, date_trunc('month', posted_on) > day AS is_late FROM lines
)
SELECT
    source_system,
    month(day)::INT AS month,
    count(*) AS line_count,
    list(lag ORDER BY lag)[ceil(0.5 * count(*))::INT] AS median_lag,
    list(lag ORDER BY lag)[ceil(0.95 * count(*))::INT] AS p95_lag,
    max(lag) AS max_lag,
    count(*) FILTER (is_late) AS late_lines,
    coalesce(sum(abs(amount)) FILTER (is_late), 0) AS late_amount
FROM lags
GROUP BY source_system, month(day)
