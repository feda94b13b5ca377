-- uses: parsed_records, csv_records
SELECT
    file_name, line_no, transaction_id, transaction_date, account_number, amount,
    fields[list_position(header, 'memo')] AS memo,
    fields[list_position(header, 'source_system')] AS source_system,
    list_count([
        fields[place] FOR place IN range(1, len(header) + 1)
        IF header[place] NOT IN ('transaction_id', 'transaction_date', 'account_number', 'amount')
    ])::INT AS extra_values
FROM parsed_records JOIN csv_records USING (file_name, line_no)
WHERE reason IS NULL
