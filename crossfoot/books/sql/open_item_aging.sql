-- uses: postings
WITH sides AS (
    SELECT
        account_number,
        sign(sum(amount)) AS direction,
        least(sum(greatest(amount, 0)), sum(greatest(-amount, 0))) AS settled
    FROM postings
    GROUP BY account_number
), items AS (
    SELECT
        account_number,
        direction,
        DATE '2024-12-31' - transaction_date AS age,
        greatest(least(abs(amount), sum(abs(amount)) OVER oldest_first - settled), 0) AS unsettled
    FROM postings JOIN sides USING (account_number)
    WHERE amount * direction > 0
    WINDOW oldest_first AS (PARTITION BY account_number ORDER BY transaction_date ROWS UNBOUNDED PRECEDING)
)
SELECT
    account_number,
    if(direction > 0, 'debit', 'credit') AS side,
    sum(unsettled) AS open_amount,
    sum(if(age <= 30, unsettled, 0)) AS age_0_30,
    sum(if(age BETWEEN 31 AND 60, unsettled, 0)) AS age_31_60,
    sum(if(age BETWEEN 61 AND 90, unsettled, 0)) AS age_61_90,
    sum(if(age > 90, unsettled, 0)) AS age_over_90
FROM items
GROUP BY account_number, direction
