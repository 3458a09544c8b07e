-- The ten schools with the most delivered lines (ties by school id), files and share of lines.
WITH per AS (
    SELECT school_id, count(*) AS lines, count(DISTINCT file_name) AS files
    FROM score_deliveries GROUP BY school_id
)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, school_id ASC) AS INTEGER) AS rank,
       school_id, lines, files, lines / (SELECT count(*) FROM score_deliveries) AS share
FROM per
ORDER BY lines DESC, school_id ASC
LIMIT 10
