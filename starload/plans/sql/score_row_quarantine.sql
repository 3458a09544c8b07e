-- Main-file rows that cannot load cleanly, with the sorted reasons.
WITH p AS (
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
r AS (
    SELECT school_id, school_name, sport_name,
           list_filter([
               CASE WHEN coalesce(athletes_2004 < 0 OR athletes_2005 < 0 OR athletes_2006 < 0 OR athletes_2007 < 0 OR athletes_2008 < 0 OR athletes_2009 < 0 OR athletes_2010 < 0 OR athletes_2011 < 0 OR athletes_2012 < 0 OR athletes_2013 < 0 OR athletes_2014 < 0, FALSE) THEN 'athletes_out_of_range' END,
               CASE WHEN sport_name IS NOT NULL AND (gender IS NULL OR gender NOT IN ('M', 'F')) THEN 'gender_unknown' END,
               CASE WHEN sport_name IS NULL THEN 'label_missing' END,
               CASE WHEN school_name IS NULL OR regexp_replace(school_name, '\s', '', 'g') = '' THEN 'school_missing' END,
               CASE WHEN coalesce(score_2004 < 0 OR score_2004 > 1000 OR score_2005 < 0 OR score_2005 > 1000 OR score_2006 < 0 OR score_2006 > 1000 OR score_2007 < 0 OR score_2007 > 1000 OR score_2008 < 0 OR score_2008 > 1000 OR score_2009 < 0 OR score_2009 > 1000 OR score_2010 < 0 OR score_2010 > 1000 OR score_2011 < 0 OR score_2011 > 1000 OR score_2012 < 0 OR score_2012 > 1000 OR score_2013 < 0 OR score_2013 > 1000 OR score_2014 < 0 OR score_2014 > 1000, FALSE) THEN 'score_out_of_range' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM p
)
SELECT * FROM r WHERE len(reasons) > 0
