WITH RECURSIVE successors AS (
    SELECT old_number, new_number FROM account_mappings
    WHERE old_number IS NOT NULL AND new_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY old_number ORDER BY mapped_at DESC NULLS LAST, new_number DESC) = 1
), listed AS (
    SELECT account_number FROM accounts WHERE account_number IS NOT NULL
), walk AS (
    SELECT old_number, old_number AS reached, []::BIGINT[] AS visited FROM successors
    UNION ALL
    SELECT w.old_number, s.new_number, list_append(visited, reached)
    FROM walk w JOIN successors s ON reached = s.old_number
    WHERE reached NOT IN (FROM listed) AND NOT list_contains(visited, reached)
), ends AS (
    SELECT *, reached IN (FROM listed) AS is_resolved
    FROM walk
    QUALIFY row_number() OVER (PARTITION BY old_number ORDER BY len(visited) DESC) = 1
)
SELECT
    old_number,
    CASE WHEN is_resolved THEN 'resolved' WHEN list_contains(visited, reached) THEN 'cycle' ELSE 'dead_end' END
        AS status,
    if(is_resolved, reached, NULL) AS final_number,
    if(is_resolved, len(visited), NULL)::INT AS hops
FROM ends
