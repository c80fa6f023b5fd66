-- uses: sheet_cells, sheet_zone_lines, sheet_column_names
SELECT file_id, line_no, col_pos, period, source_id, column_name, cell,
       if(value IS NULL, 'not_integer', 'negative') AS reason
FROM sheet_zone_lines
JOIN sheet_cells USING (file_id, line_no, period)
JOIN sheet_column_names USING (file_id, col_pos, period)
WHERE origin = 'yearly' AND kind = 'zone' AND kept AND col_pos >= 4
  AND trim(cell, ' ') != '' AND (value IS NULL OR value < 0)
