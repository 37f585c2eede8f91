WITH headed AS (SELECT *, unnest(list_distinct(names)) AS column_name FROM landed_files WHERE kind = 'orders'),
filled AS (
    SELECT column_name, count(cells[list_position(headed.names, column_name)]) AS cell_count
    FROM landed_records JOIN headed USING (file_name)
    WHERE line_no IN (SELECT line_no FROM landed_orders)
    GROUP BY column_name
)
SELECT column_name, column_name IN (SELECT column_name FROM required_columns WHERE kind = 'orders') AS required,
       count(*) AS file_count, count(DISTINCT list_position(names, column_name)) AS position_count,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed, coalesce(max(cell_count), 0) AS filled_cells
FROM headed LEFT JOIN filled USING (column_name)
GROUP BY column_name
