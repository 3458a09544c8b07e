-- Delivered lines whose (school, label) pair no main-file line carries, null equal to null.
SELECT s.file_name, s.line_number, s.school_id, s.school_name, s.sport_name
FROM score_deliveries AS s
WHERE NOT EXISTS (
    SELECT 1 FROM team_scores AS t
    WHERE t.school_name IS NOT DISTINCT FROM s.school_name AND t.sport_name IS NOT DISTINCT FROM s.sport_name
)
