-- Each journal row once per matching chart row, or once if there is none.
-- uses: dated_lines
SELECT *, in_year AND is_known AS is_valid FROM dated_lines LEFT JOIN accounts USING (account_number)
