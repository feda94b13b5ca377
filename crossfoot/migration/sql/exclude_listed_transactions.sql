-- uses: valid_ledger_lines, validate_balances
SELECT * FROM valid_ledger_lines v ANTI JOIN validate_balances u ON v.transaction_id IS NOT DISTINCT FROM u.transaction_id
