-- uses: trial_balance, settled_types
WITH balances AS (
    SELECT
        account_number,
        if(account_number = 3100100, 'equity', coalesce(account_type, 'unclassified')) AS account_type,
        coalesce(closing_balance, 0) AS balance_before
    FROM trial_balance
    FULL JOIN (VALUES (3100100::BIGINT)) retained(account_number) USING (account_number)
    LEFT JOIN settled_types USING (account_number)
)
SELECT
    *,
    CASE
        WHEN account_type IN ('income', 'expense') THEN -balance_before
        WHEN account_number = 3100100
            THEN sum(if(account_type IN ('income', 'expense'), balance_before, 0)) OVER ()
        ELSE 0
    END AS closing_amount,
    balance_before + closing_amount AS balance_after
FROM balances
