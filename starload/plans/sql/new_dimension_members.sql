-- School and sport members first seen in deliveries, with the earliest file that brought each.
WITH team_parsed AS (
    SELECT school_id, school_name, sport_name, athletes_2004, score_2004, athletes_2005, score_2005, athletes_2006, score_2006, athletes_2007, score_2007, athletes_2008, score_2008, athletes_2009, score_2009, athletes_2010, score_2010, athletes_2011, score_2011, athletes_2012, score_2012, athletes_2013, score_2013, athletes_2014, score_2014,
           CASE WHEN coalesce(tail, head) = head THEN 'M'
                WHEN head = 'Men''s' THEN 'M'
                WHEN head = 'Women''s' THEN 'F'
                ELSE head END AS gender,
           coalesce(tail, head) AS sport
    FROM (SELECT *,
                 CASE WHEN strpos(sport_name, ' ') > 0 THEN substr(sport_name, 1, strpos(sport_name, ' ') - 1) ELSE sport_name END AS head,
                 CASE WHEN strpos(sport_name, ' ') > 0 THEN substr(sport_name, strpos(sport_name, ' ') + 1) END AS tail
          FROM team_scores) AS split
),
sent_parsed AS (
    SELECT file_name, line_number, received_at, school_id, school_name, sport_name, athletes_2004, score_2004, athletes_2005, score_2005, athletes_2006, score_2006, athletes_2007, score_2007, athletes_2008, score_2008, athletes_2009, score_2009, athletes_2010, score_2010, athletes_2011, score_2011, athletes_2012, score_2012, athletes_2013, score_2013, athletes_2014, score_2014,
           CASE WHEN coalesce(tail, head) = head THEN 'M'
                WHEN head = 'Men''s' THEN 'M'
                WHEN head = 'Women''s' THEN 'F'
                ELSE head END AS gender,
           coalesce(tail, head) AS sport
    FROM (SELECT *,
                 CASE WHEN strpos(sport_name, ' ') > 0 THEN substr(sport_name, 1, strpos(sport_name, ' ') - 1) ELSE sport_name END AS head,
                 CASE WHEN strpos(sport_name, ' ') > 0 THEN substr(sport_name, strpos(sport_name, ' ') + 1) END AS tail
          FROM score_deliveries) AS split
),
schools AS (
    SELECT school_name, file_name, received_at,
           row_number() OVER (PARTITION BY school_name ORDER BY received_at, file_name, line_number) AS rn
    FROM sent_parsed AS s
    WHERE NOT EXISTS (SELECT 1 FROM team_parsed AS t WHERE t.school_name IS NOT DISTINCT FROM s.school_name)
),
sports AS (
    SELECT gender, sport, file_name, received_at,
           row_number() OVER (PARTITION BY gender, sport ORDER BY received_at, file_name, line_number) AS rn
    FROM sent_parsed AS s
    WHERE NOT EXISTS (SELECT 1 FROM team_parsed AS t
                      WHERE t.gender IS NOT DISTINCT FROM s.gender AND t.sport IS NOT DISTINCT FROM s.sport)
)
SELECT 'school' AS member_type, school_name, CAST(NULL AS VARCHAR) AS gender, CAST(NULL AS VARCHAR) AS sport,
       file_name AS first_file, received_at AS first_received
FROM schools WHERE rn = 1
UNION ALL
SELECT 'sport', NULL, gender, sport, file_name, received_at FROM sports WHERE rn = 1
