-- The migrated lines with signed amounts.
-- uses: clean_lines
SELECT account_number, transaction_date, transaction_id, debit_amount - credit_amount AS amount FROM clean_lines
