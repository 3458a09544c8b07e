-- Gender and sport parsed from each team label: split at the first space, a one-word
-- label takes gender M, then the exact prefixes Men's and Women's become M and F.
SELECT school_id, school_name, sport_name,
           CASE WHEN coalesce(tail, head) = head THEN 'M'
                WHEN head = 'Men''s' THEN 'M'
                WHEN head = 'Women''s' THEN 'F'
                ELSE head END AS gender,
           coalesce(tail, head) AS sport
    FROM (SELECT *,
                 CASE WHEN strpos(sport_name, ' ') > 0 THEN substr(sport_name, 1, strpos(sport_name, ' ') - 1) ELSE sport_name END AS head,
                 CASE WHEN strpos(sport_name, ' ') > 0 THEN substr(sport_name, strpos(sport_name, ' ') + 1) END AS tail
          FROM team_scores) AS split
