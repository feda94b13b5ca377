-- Each record's typed values, and the reason to reject it, if any.
-- uses: csv_records, require_columns
WITH texts AS (
    SELECT
        *,
        fields[list_position(header, 'transaction_id')] AS id_text,
        fields[list_position(header, 'transaction_date')] AS transaction_date,
        fields[list_position(header, 'account_number')] AS account_text,
        fields[list_position(header, 'amount')] AS amount_text
    FROM csv_records JOIN require_columns USING (file_name)
)
SELECT
    file_name, line_no, line_text,
    try_cast(regexp_extract(id_text, '^([+-]?[0-9]+)(\.0)?$', 1) AS BIGINT) AS transaction_id,
    transaction_date,
    try_cast(regexp_extract(account_text, '^([+-]?[0-9]+)(\.0)?$', 1) AS BIGINT) AS account_number,
    try_cast(regexp_extract(amount_text, '^[+-]?[0-9]+(\.[0-9]+)?$') AS DECIMAL(18, 2)) AS amount,
    CASE
        WHEN NOT header_ok THEN 'bad_header'
        WHEN fields IS NULL THEN 'bad_quoting'
        WHEN len(fields) <> len(header) THEN 'field_count'
        WHEN id_text IS NOT NULL AND transaction_id IS NULL THEN 'bad_transaction_id'
        WHEN account_text IS NOT NULL AND account_number IS NULL THEN 'bad_account_number'
        WHEN amount_text IS NOT NULL AND amount IS NULL THEN 'bad_amount'
    END AS reason
FROM texts
