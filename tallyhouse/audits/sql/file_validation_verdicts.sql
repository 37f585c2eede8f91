WITH faults AS (
    SELECT file_name, bool_or(malformed) AS malformed, count(DISTINCT line_no) AS lines, min(place) AS place
    FROM landed_cells
    WHERE malformed OR unreadable
    GROUP BY file_name
),
gaps AS (
    SELECT file_name, string_agg(column_name, ', ' ORDER BY place) AS missing
    FROM landed_files JOIN required_columns USING (kind)
    WHERE NOT list_contains(names, column_name)
    GROUP BY file_name
)
SELECT file_name, kind,
       CASE WHEN malformed THEN 'malformed' WHEN missing IS NOT NULL THEN 'missing_columns'
            WHEN lines > 0 THEN 'bad_value' ELSE 'ok' END AS verdict,
       CASE verdict WHEN 'missing_columns' THEN format('[{}] missing columns: {}', kind, missing)
                    WHEN 'bad_value' THEN format('Failed to coerce {}.{} to {}', kind, column_name, column_type)
       END AS message,
       coalesce(lines, 0) AS bad_lines
FROM landed_files
LEFT JOIN faults USING (file_name)
LEFT JOIN gaps USING (file_name)
LEFT JOIN required_columns USING (kind, place)
WHERE kind IS NOT NULL
