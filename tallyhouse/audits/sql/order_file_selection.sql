SELECT file_name,
       CASE WHEN kind IS DISTINCT FROM 'orders' THEN 'no_match'
            WHEN digits = '' THEN 'undated'
            WHEN f.name_date IS NULL THEN 'bad_date'
            WHEN f.name_date < DATE '2025-10-23' THEN 'before'
            WHEN f.name_date > DATE '2025-10-26' THEN 'after'
            ELSE 'in_range' END AS verdict,
       CASE WHEN kind = 'orders' THEN f.name_date END AS name_date,
       verdict IN ('undated', 'in_range') AS selected,
       (SELECT count(*) FROM landing_lines l WHERE l.file_name = f.file_name AND csv_line <> '') AS line_count
FROM landed_files f
