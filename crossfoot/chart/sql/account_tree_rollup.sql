-- uses: clean_lines
WITH RECURSIVE numbers AS (
    SELECT account_number FROM account_tree
    UNION SELECT parent_number FROM account_tree
    UNION SELECT account_number FROM clean_lines
), members AS (
    SELECT account_number AS top, account_number AS member FROM numbers WHERE account_number IS NOT NULL
    UNION
    SELECT top, account_number FROM members JOIN account_tree ON parent_number = member
    WHERE account_number IS NOT NULL
)
SELECT
    top AS account_number,
    count(DISTINCT member) AS member_count,
    count(c.account_number) AS line_count,
    coalesce(sum(debit_amount - credit_amount), 0) AS balance
FROM members LEFT JOIN clean_lines c ON member = c.account_number
GROUP BY top
