-- Files that arrived more than two calendar days after their business date.
WITH f AS (SELECT file_name, min(received_at) AS received_at FROM score_deliveries GROUP BY file_name)
SELECT file_name, CAST(strptime(regexp_extract(file_name, '(\d{8})', 1), '%Y%m%d') AS DATE) AS file_date, received_at,
       CAST(date_diff('day', CAST(strptime(regexp_extract(file_name, '(\d{8})', 1), '%Y%m%d') AS DATE), CAST(timezone('UTC', received_at) AS DATE)) AS INTEGER) AS days_late
FROM f WHERE date_diff('day', CAST(strptime(regexp_extract(file_name, '(\d{8})', 1), '%Y%m%d') AS DATE), CAST(timezone('UTC', received_at) AS DATE)) > 2
