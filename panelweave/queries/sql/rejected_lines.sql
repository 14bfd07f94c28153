-- uses: checked_lines
SELECT line_id, wave, file_role, reason, variable_code, line_text
FROM checked_lines WHERE reason IS NOT NULL
