-- uses: transform_journal
SELECT * FROM transform_journal
