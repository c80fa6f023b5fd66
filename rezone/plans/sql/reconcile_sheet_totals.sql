-- uses: sheet_cells, sheet_zone_lines, sheet_column_names
WITH total_lines AS (
    SELECT file_id, min(line_no) AS total_line FROM sheet_zone_lines WHERE zone_no = 999 GROUP BY ALL
), sums AS (
    SELECT file_id, col_pos, period, column_name,
           coalesce(sum(value) FILTER (line_no = total_line), 0)::BIGINT AS printed,
           coalesce(sum(value) FILTER (kind = 'zone'), 0)::BIGINT AS summed
    FROM sheet_zone_lines
    JOIN total_lines USING (file_id)
    JOIN sheet_cells USING (file_id, line_no, period)
    JOIN sheet_column_names USING (file_id, col_pos, period)
    WHERE origin = 'yearly' AND kept AND col_pos >= 4
    GROUP BY ALL
)
SELECT *, summed - printed AS difference FROM sums WHERE summed != printed
