-- Directory snapshot rows as school, conference and type, with the snapshot date.
SELECT file_name, CAST(strptime(regexp_extract(file_name, '(\d{8})', 1), '%Y%m%d') AS DATE) AS snapshot_date,
       common_name AS school_name, primary_conference AS school_conference, control AS school_type
FROM directory_rows
