-- uses: sheet_lines
SELECT file_id, line_no, period, encoding, line
FROM sheet_lines
WHERE origin = 'yearly'
