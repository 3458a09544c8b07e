-- Each school's (conference, type) across snapshots: first and last seen, snapshots, current.
WITH d AS (
    SELECT CAST(strptime(regexp_extract(file_name, '(\d{8})', 1), '%Y%m%d') AS DATE) AS snapshot_date, common_name AS school_name,
           primary_conference AS school_conference, control AS school_type
    FROM directory_rows
)
SELECT school_name, school_conference, school_type,
       min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       CAST(count(DISTINCT snapshot_date) AS INTEGER) AS snapshots,
       max(snapshot_date) = (SELECT max(snapshot_date) FROM d) AS current
FROM d WHERE school_name IS NOT NULL GROUP BY school_name, school_conference, school_type
