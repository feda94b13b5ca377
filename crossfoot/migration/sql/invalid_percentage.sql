-- uses: quality_gate
SELECT invalid_pct FROM quality_gate
