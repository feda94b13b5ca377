-- Each journal row once, with its day, its two sides and the two tests of validity.
-- uses: days
SELECT
    j.*,
    day,
    greatest(amount, 0) AS debit_amount,
    greatest(-amount, 0) AS credit_amount,
    coalesce(year(day) = 2024, false) AS in_year,
    EXISTS (SELECT 1 FROM accounts a WHERE a.account_number = j.account_number) AS is_known
FROM journal_entries j LEFT JOIN days USING (transaction_date)
