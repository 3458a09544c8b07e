-- Per snapshot after the first: schools added, removed, changed and unchanged against the one before.
WITH d AS (
    SELECT CAST(strptime(regexp_extract(file_name, '(\d{8})', 1), '%Y%m%d') AS DATE) AS snapshot_date, common_name AS school_name,
           primary_conference AS school_conference, control AS school_type
    FROM directory_rows WHERE common_name IS NOT NULL
),
dates AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
    FROM (SELECT DISTINCT snapshot_date FROM d)
),
sets AS (
    SELECT snapshot_date, school_name,
           list_sort(list_distinct(list(coalesce(school_conference, '~') || '|' || coalesce(school_type, '~')
                                        || '|' || CAST(school_conference IS NULL AS VARCHAR) || CAST(school_type IS NULL AS VARCHAR)))) AS pairs
    FROM d GROUP BY snapshot_date, school_name
),
now AS (SELECT s.*, dt.prev_date FROM sets AS s JOIN dates AS dt USING (snapshot_date) WHERE dt.prev_date IS NOT NULL),
before AS (SELECT dt.snapshot_date, s.school_name, s.pairs FROM sets AS s JOIN dates AS dt ON s.snapshot_date = dt.prev_date),
both_sides AS (
    SELECT coalesce(n.snapshot_date, b.snapshot_date) AS snapshot_date, n.pairs AS new_pairs, b.pairs AS old_pairs
    FROM now AS n FULL OUTER JOIN before AS b ON n.snapshot_date = b.snapshot_date AND n.school_name = b.school_name
)
SELECT dt.snapshot_date,
       count(*) FILTER (WHERE new_pairs IS NOT NULL AND old_pairs IS NULL) AS added,
       count(*) FILTER (WHERE new_pairs IS NULL AND old_pairs IS NOT NULL) AS removed,
       count(*) FILTER (WHERE new_pairs IS NOT NULL AND old_pairs IS NOT NULL AND new_pairs <> old_pairs) AS changed,
       count(*) FILTER (WHERE new_pairs IS NOT NULL AND old_pairs IS NOT NULL AND new_pairs = old_pairs) AS unchanged
FROM dates AS dt LEFT JOIN both_sides AS x ON x.snapshot_date = dt.snapshot_date
WHERE dt.prev_date IS NOT NULL
GROUP BY dt.snapshot_date
