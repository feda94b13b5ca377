-- uses: named_lines, clean_lines
WITH stages AS (
    SELECT 'source' AS stage, account_number, coalesce(amount, 0) AS amount FROM journal_entries
    UNION ALL SELECT if(is_valid, 'valid', 'invalid'), account_number, coalesce(amount, 0) FROM named_lines
    UNION ALL SELECT 'migrated', account_number, debit_amount - credit_amount FROM clean_lines
), weighted AS (
    SELECT
        *,
        (stage = 'source')::INT AS source,
        (stage IN ('valid', 'invalid'))::INT - source AS extra,
        (stage = 'invalid')::INT AS invalid,
        (stage = 'migrated')::INT AS migrated,
        (stage = 'valid')::INT - migrated AS unbalanced
    FROM stages
)
SELECT
    account_number,
    sum(source)::BIGINT AS source_lines, sum(source * amount) AS source_amount,
    sum(extra)::BIGINT AS extra_lines, sum(extra * amount) AS extra_amount,
    sum(invalid)::BIGINT AS invalid_lines, sum(invalid * amount) AS invalid_amount,
    sum(unbalanced)::BIGINT AS unbalanced_lines, sum(unbalanced * amount) AS unbalanced_amount,
    sum(migrated)::BIGINT AS migrated_lines, sum(migrated * amount) AS migrated_amount
FROM weighted
GROUP BY account_number
