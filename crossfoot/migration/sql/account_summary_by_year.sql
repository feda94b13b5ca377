-- uses: counted_lines
SELECT year(day)::INT AS year, account_name, count(*) AS line_count, sum(coalesce(amount, 0)) AS final_balance
FROM counted_lines
WHERE is_known AND day IS NOT NULL
GROUP BY ALL
