-- uses: parsed_lines
SELECT line_id, export_date, file_name, chunk_id, line_no, line_text, reason FROM parsed_lines WHERE reason IS NOT NULL
