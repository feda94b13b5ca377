WITH neighbours AS (
    SELECT transaction_id::HUGEINT AS id, lead(transaction_id) OVER (ORDER BY transaction_id)::HUGEINT AS next_id
    FROM journal_entries
)
SELECT (id + 1)::BIGINT AS gap_start, (next_id - 1)::BIGINT AS gap_end, (next_id - id - 1)::BIGINT AS missing_count
FROM neighbours
WHERE next_id - id > 1
