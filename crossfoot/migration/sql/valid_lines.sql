-- uses: transform_journal
SELECT * FROM transform_journal WHERE is_valid_transaction = 1
