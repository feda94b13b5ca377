-- uses: transform_journal, validate_balances, account_summary, invalid_lines, migration_report
WITH outputs AS (
    SELECT 'transformed' AS output_name, count(*) AS row_count FROM transform_journal
    UNION ALL SELECT 'validation', count(*) FROM validate_balances
    UNION ALL SELECT 'summary', count(*) FROM account_summary
    UNION ALL SELECT 'invalid', count(*) FROM invalid_lines
    UNION ALL SELECT 'clean', if(invalid_pct > 1, NULL, valid_records) FROM quality_gate
    UNION ALL SELECT 'report', if(invalid_pct <= 1, (SELECT count(*) FROM migration_report), NULL) FROM quality_gate
)
SELECT output_name, row_count IS NOT NULL AS written, row_count FROM outputs
