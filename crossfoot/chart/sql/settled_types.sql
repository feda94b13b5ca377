-- The accounts that have exactly one of the five types.
SELECT account_number, min(word) AS account_type
FROM (
    SELECT *, translate(trim(account_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
    FROM account_types
)
WHERE word IN ('asset', 'liability', 'equity', 'income', 'expense')
GROUP BY account_number
HAVING count(DISTINCT word) = 1
