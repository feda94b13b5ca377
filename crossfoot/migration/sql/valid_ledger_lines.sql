-- uses: valid_lines
SELECT * EXCLUDE (is_valid_transaction) FROM valid_lines
