-- uses: named_lines
SELECT account_name, sum(coalesce(amount, 0)) AS balance FROM named_lines WHERE is_valid GROUP BY account_name
