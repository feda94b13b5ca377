-- The journal that a load of the delivery stores.
-- uses: parsed_records
SELECT transaction_id, transaction_date, account_number, amount FROM parsed_records WHERE reason IS NULL
