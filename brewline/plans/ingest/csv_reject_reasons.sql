-- Every invalid data line with its first fault.
SELECT line_id, file_name, line_no, line_text, reason, field_name
FROM checked_lines
WHERE reason IS NOT NULL
