-- uses: validate_balances
SELECT * FROM validate_balances
