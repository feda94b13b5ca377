-- uses: counted_lines
SELECT account_name, sum(coalesce(amount, 0)) AS final_balance FROM counted_lines WHERE is_valid GROUP BY ALL
