-- DuckDB's levenshtein counts bytes, so it only narrows the search; the edit is then tested by code point.
-- uses: account_summary
WITH names AS (
    SELECT *, trim(regexp_replace(lower(nfc_normalize(account_name)), '[ \t\r\n]+', ' ', 'g'), ' ') AS folded
    FROM account_summary
    WHERE folded <> ''
), near AS MATERIALIZED (
    SELECT
        a.account_name AS name_a, b.account_name AS name_b, a.folded AS x, b.folded AS y,
        a.final_balance + b.final_balance AS combined_balance
    FROM names a JOIN names b ON a.account_name < b.account_name
    WHERE abs(length(x) - length(y)) <= 1 AND levenshtein(x, y) <= 4
)
SELECT name_a, name_b, (x <> y)::INT AS distance, combined_balance
FROM near
WHERE list_bool_or([
    x[:i] = y[:i] AND (x[i + 2:] = y[i + 2:] OR x[i + 2:] = y[i + 1:] OR x[i + 1:] = y[i + 2:])
    FOR i IN range(length(x) + 1)
])
