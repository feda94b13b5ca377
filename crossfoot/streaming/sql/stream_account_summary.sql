-- uses: account_summary
SELECT * FROM account_summary
