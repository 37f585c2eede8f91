-- Each non-empty line of a known kind of file, as a list of unquoted cells in which the null markers are null.
WITH split AS (
    SELECT *, [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
               FOR cell IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS texts
    FROM landing_lines JOIN landed_files USING (file_name)
    WHERE csv_line <> '' AND kind IS NOT NULL
)
SELECT line_no, file_name, kind, names, csv_line, len(texts) > len(names) AS malformed,
       [CASE WHEN cell NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
                               '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN cell END
        FOR cell IN texts] AS cells
FROM split
