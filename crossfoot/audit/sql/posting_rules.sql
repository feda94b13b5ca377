WITH entries AS (
    SELECT DISTINCT transaction_id AS basket, account_number AS item
    FROM journal_entries SEMI JOIN accounts USING (account_number)
    WHERE transaction_id IS NOT NULL
), frequent AS (
    SELECT *, count(DISTINCT basket) OVER () AS baskets
    FROM entries
    QUALIFY count(*) OVER (PARTITION BY item) >= greatest(5, 0.001 * baskets)
), givens AS (
    SELECT a.basket, a.item AS given_a, nullif(b.item, a.item) AS given_b,
        count(*) OVER (PARTITION BY a.item, b.item) AS given_count
    FROM frequent a JOIN frequent b ON a.basket = b.basket AND a.item <= b.item
), thens AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS then_count FROM frequent
)
SELECT
    given_a,
    given_b,
    item AS then_account,
    count(*) AS support_count,
    support_count / given_count AS confidence,
    confidence / (then_count / baskets) AS lift
FROM givens JOIN thens USING (basket)
WHERE item <> given_a AND item IS DISTINCT FROM given_b
GROUP BY given_a, given_b, item, given_count, then_count, baskets
HAVING support_count >= greatest(5, 0.001 * baskets) AND confidence >= 0.5
