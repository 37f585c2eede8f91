WITH runs AS (
    SELECT unnest([DATE '2025-11-01', DATE '2025-11-15', DATE '2025-12-08', DATE '2026-01-16']) AS ran_on
),
covered AS (
    SELECT ran_on, unnest(generate_series(DATE '2025-10-23', ran_on, INTERVAL 1 DAY))::DATE AS day FROM runs
),
looks AS (
    SELECT day, ran_on, coalesce(landed_at <= ran_on + INTERVAL 6 HOUR, false) AS saw_file
    FROM covered LEFT JOIN landed_files ON file_day = day
)
SELECT day AS run_date, min(ran_on) FILTER (saw_file) AS loaded_on, count(*) FILTER (NOT saw_file)::INT AS missed_runs,
       coalesce(max(stored) FILTER (saw_file), 0) AS row_count
FROM looks LEFT JOIN (SELECT run_date AS day, count(*) AS stored FROM landed_days GROUP BY 1) USING (day)
GROUP BY day
