-- uses: dated_lines, resolve_account_mappings
SELECT
    transaction_id,
    transaction_date,
    coalesce(final_number, l.account_number) AS account_number,
    amount,
    l.account_number AS original_number,
    CASE WHEN is_known THEN 'current' WHEN status = 'resolved' THEN 'remapped' ELSE 'unresolved' END AS outcome
FROM dated_lines l LEFT JOIN resolve_account_mappings ON l.account_number = old_number
