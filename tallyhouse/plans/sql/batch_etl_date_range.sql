SELECT * EXCLUDE (line_no)
FROM landed_enriched
WHERE order_date::DATE BETWEEN DATE '2025-10-23' AND DATE '2025-10-26'
  AND _source IN (
      SELECT file_name FROM landed_files WHERE digits = '' OR name_date BETWEEN DATE '2025-10-23' AND DATE '2025-10-26'
  )
