SELECT kind, column_name, column_type, count(line_no) AS line_count, count(line_no) - count(cell) AS null_cells,
       count(*) FILTER (unreadable) AS bad_cells, count(DISTINCT file_name) FILTER (unreadable) AS bad_files
FROM required_columns LEFT JOIN (SELECT * FROM landed_cells WHERE NOT malformed) USING (kind, column_name)
GROUP BY ALL
