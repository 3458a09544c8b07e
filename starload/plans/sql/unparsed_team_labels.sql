-- Distinct labels of both score tables whose parsed gender is not exactly M or F.
WITH labels AS (
    SELECT sport_name FROM team_scores WHERE sport_name IS NOT NULL
    UNION ALL
    SELECT sport_name FROM score_deliveries WHERE sport_name IS NOT NULL
),
counted AS (SELECT sport_name, count(*) AS lines FROM labels GROUP BY sport_name),
p AS (
    SELECT sport_name, lines,
           CASE WHEN coalesce(tail, head) = head THEN 'M'
                WHEN head = 'Men''s' THEN 'M'
                WHEN head = 'Women''s' THEN 'F'
                ELSE head END AS gender,
           coalesce(tail, head) AS sport
    FROM (SELECT *,
                 CASE WHEN strpos(sport_name, ' ') > 0 THEN substr(sport_name, 1, strpos(sport_name, ' ') - 1) ELSE sport_name END AS head,
                 CASE WHEN strpos(sport_name, ' ') > 0 THEN substr(sport_name, strpos(sport_name, ' ') + 1) END AS tail
          FROM counted) AS split
)
SELECT sport_name, gender, sport, lines FROM p WHERE gender IS NULL OR gender NOT IN ('M', 'F')
