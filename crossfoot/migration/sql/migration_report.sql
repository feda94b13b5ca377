-- uses: quality_gate, report_metrics, clean_lines, validate_balances
WITH table_rows AS (
    SELECT 6 AS section, [
        'transaction_id', 'transaction_date', 'account_number', 'account_name', 'debit_amount', 'credit_amount'
    ] AS cells
    UNION ALL SELECT 7, [*COLUMNS(*)] FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, 'NaN') FROM clean_lines)
    UNION ALL SELECT 9, ['transaction_id', 'total_debits', 'total_credits']
    UNION ALL SELECT 10, [*COLUMNS(*)] FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, 'NaN') FROM validate_balances)
), cells AS (
    SELECT section, row_id, generate_subscripts(cells, 1) AS place, unnest(cells) AS cell
    FROM (SELECT *, row_number() OVER () AS row_id FROM table_rows)
), padded AS (
    SELECT *, lpad(cell, (max(length(cell)) OVER (PARTITION BY section < 8, place))::INT, ' ') AS text FROM cells
), report AS (
    SELECT 1 AS section, '=== Data Migration Valid Transactions Report ===' AS line
    UNION ALL SELECT CASE line[1] WHEN 'T' THEN 2 WHEN 'V' THEN 3 ELSE 4 END, line FROM report_metrics
    UNION ALL SELECT 5, '=== Transformed Transactions ==='
    UNION ALL SELECT 8, '=== Validation Transactions ==='
    UNION ALL
    SELECT section, translate(string_agg(text, ' ' ORDER BY place), chr(13) || chr(10), '  ')
    FROM padded
    GROUP BY section, row_id
)
SELECT * FROM report WHERE (SELECT passed AND total_records > 0 FROM quality_gate)
