-- uses: clean_lines, merge_corrections, days
WITH balanced AS (
    SELECT * FROM merge_corrections QUALIFY sum(coalesce(amount, 0)) OVER (PARTITION BY transaction_id) = 0
), corrected AS (
    SELECT transaction_id, day, account_number, account_name, greatest(amount, 0), greatest(-amount, 0)
    FROM balanced JOIN days USING (transaction_date) JOIN accounts USING (account_number)
    WHERE year(day) = 2024
), changes AS (
    SELECT *, 'remove' AS action FROM (FROM clean_lines EXCEPT ALL FROM corrected)
    UNION ALL SELECT *, 'add' FROM (FROM corrected EXCEPT ALL FROM clean_lines)
)
SELECT *, count(*) AS copies FROM changes GROUP BY ALL
