-- Each delivered file with its kind, its header's names and the date in its name.
SELECT file_name, landed_at,
       CASE WHEN file_name GLOB 'orders*.csv' THEN 'orders'
            WHEN file_name = 'products.csv' THEN 'products'
            WHEN file_name = 'inventory.csv' THEN 'inventory' END AS kind,
       coalesce([CASE WHEN name LIKE '"%"' THEN replace(name[2:-2], '""', '"') ELSE name END
                 FOR name IN regexp_extract_all(header || ',', '("(?:[^"]|"")*"|[^,]*),', 1)], []) AS names,
       regexp_extract(file_name, '[0-9]{8}') AS digits,
       CASE WHEN digits >= '0001' THEN try_strptime(digits, '%Y%m%d')::DATE END AS name_date,
       CASE WHEN regexp_full_match(file_name, 'orders_[0-9]{8}\.csv') THEN name_date END AS file_day
FROM landing_files
