-- uses: quality_gate
SELECT total_records, invalid_records, valid_records FROM quality_gate
