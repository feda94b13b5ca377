-- uses: merge_corrections
SELECT * FROM merge_corrections
