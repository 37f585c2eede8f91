WITH delivered AS (
    SELECT file_day AS run_date, date_sub('hour', (file_day + 1)::TIMESTAMP, landed_at) AS delay_hours,
           count(csv_line) FILTER (csv_line <> '') AS lines
    FROM landed_files LEFT JOIN landing_lines USING (file_name)
    WHERE file_day IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date FROM delivered
),
compared AS (
    SELECT *, median(nullif(lines, 0)) OVER (ORDER BY run_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_lines
    FROM calendar LEFT JOIN delivered USING (run_date)
)
SELECT run_date,
       CASE WHEN lines IS NULL THEN 'missing' WHEN lines = 0 THEN 'empty' WHEN lines < usual_lines / 2 THEN 'thin'
            WHEN delay_hours > 24 THEN 'late' ELSE 'ok' END AS verdict,
       coalesce(lines, 0) AS line_count, usual_lines, delay_hours
FROM compared
