-- uses: parsed_records
SELECT file_name, line_no, line_text, reason FROM parsed_records WHERE reason IS NOT NULL
