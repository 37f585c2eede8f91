-- One row per line and required column, with the cell read as its type.
-- A number is whole if its exponent and trailing zeros make up for its decimals.
WITH texts AS (
    SELECT line_no, file_name, kind, malformed, place, column_name, column_type,
           cells[list_position(names, column_name)] AS cell
    FROM landed_records JOIN required_columns USING (kind)
),
numbers AS (
    SELECT *, regexp_extract(cell, '^ *([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))? *$',
                             ['sign', 'whole', 'decimals', 'exponent']) AS part
    FROM texts
),
scaled AS (
    SELECT *, part.whole || part.decimals AS digits, trim(digits, '0') AS significant,
           coalesce(try_cast(part.exponent AS DOUBLE), 0) - len(part.decimals)
               + len(digits) - len(rtrim(digits, '0')) AS zeros
    FROM numbers
),
typed AS (
    SELECT line_no, file_name, kind, malformed, place, column_name, cell,
           CASE WHEN column_type <> 'int' OR digits = '' THEN NULL
                WHEN significant = '' THEN 0
                WHEN zeros BETWEEN 0 AND 18 THEN try_cast(part.sign || significant || repeat('0', zeros::INT) AS BIGINT)
           END AS as_int,
           CASE WHEN column_type = 'float' AND digits <> '' AND isfinite(try_cast(cell AS DOUBLE)) THEN cell::DOUBLE
           END AS as_float,
           CASE WHEN column_type = 'date' AND cell >= '0001'
                     AND regexp_full_match(cell, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                THEN try_cast(cell AS TIMESTAMP)
           END AS as_date,
           CASE WHEN column_type = 'str' THEN cell END AS as_str
    FROM scaled
)
SELECT *, cell IS NOT NULL AND as_int IS NULL AND as_float IS NULL AND as_date IS NULL AND as_str IS NULL AS unreadable
FROM typed
