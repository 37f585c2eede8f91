SELECT line_no, file_name, CASE WHEN malformed THEN 'malformed' ELSE 'bad_value' END AS reason,
       string_agg(column_name, ',' ORDER BY place) FILTER (NOT malformed) AS bad_columns, csv_line
FROM landed_cells JOIN landing_lines USING (line_no, file_name)
WHERE malformed OR unreadable
GROUP BY line_no, file_name, malformed, csv_line
