-- uses: parsed_lines
SELECT * EXCLUDE (file_name, chunk_id, line_no, line_text, reason) FROM parsed_lines WHERE reason IS NULL
