-- uses: quality_gate
SELECT unnest([
    'Total records processed: ' || total_records,
    'Valid records after filtering: ' || valid_records,
    'Invalid percentage: ' || round(invalid_pct, 2)::DECIMAL(5, 2) || '%'
]) AS line
FROM quality_gate
WHERE total_records > 0
