-- Per year, measure totals over the wide columns and over the unpivoted rows.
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
team_long AS (
    SELECT p.school_name, p.sport, p.gender,
           CASE y.year WHEN 2004 THEN p.athletes_2004 WHEN 2005 THEN p.athletes_2005 WHEN 2006 THEN p.athletes_2006 WHEN 2007 THEN p.athletes_2007 WHEN 2008 THEN p.athletes_2008 WHEN 2009 THEN p.athletes_2009 WHEN 2010 THEN p.athletes_2010 WHEN 2011 THEN p.athletes_2011 WHEN 2012 THEN p.athletes_2012 WHEN 2013 THEN p.athletes_2013 WHEN 2014 THEN p.athletes_2014 END AS num_athletes,
           CASE y.year WHEN 2004 THEN p.score_2004 WHEN 2005 THEN p.score_2005 WHEN 2006 THEN p.score_2006 WHEN 2007 THEN p.score_2007 WHEN 2008 THEN p.score_2008 WHEN 2009 THEN p.score_2009 WHEN 2010 THEN p.score_2010 WHEN 2011 THEN p.score_2011 WHEN 2012 THEN p.score_2012 WHEN 2013 THEN p.score_2013 WHEN 2014 THEN p.score_2014 END AS academic_score,
           CAST(y.year AS INTEGER) AS year
    FROM team_parsed AS p CROSS JOIN (VALUES (2004), (2005), (2006), (2007), (2008), (2009), (2010), (2011), (2012), (2013), (2014)) AS y(year)
),
wide AS (
    SELECT CAST(y.year AS INTEGER) AS year,
           CAST(coalesce(sum(CASE y.year WHEN 2004 THEN t.athletes_2004 WHEN 2005 THEN t.athletes_2005 WHEN 2006 THEN t.athletes_2006 WHEN 2007 THEN t.athletes_2007 WHEN 2008 THEN t.athletes_2008 WHEN 2009 THEN t.athletes_2009 WHEN 2010 THEN t.athletes_2010 WHEN 2011 THEN t.athletes_2011 WHEN 2012 THEN t.athletes_2012 WHEN 2013 THEN t.athletes_2013 WHEN 2014 THEN t.athletes_2014 END), 0) AS BIGINT) AS wide_athletes,
           CAST(coalesce(sum(CASE y.year WHEN 2004 THEN t.score_2004 WHEN 2005 THEN t.score_2005 WHEN 2006 THEN t.score_2006 WHEN 2007 THEN t.score_2007 WHEN 2008 THEN t.score_2008 WHEN 2009 THEN t.score_2009 WHEN 2010 THEN t.score_2010 WHEN 2011 THEN t.score_2011 WHEN 2012 THEN t.score_2012 WHEN 2013 THEN t.score_2013 WHEN 2014 THEN t.score_2014 END), 0) AS BIGINT) AS wide_score
    FROM (VALUES (2004), (2005), (2006), (2007), (2008), (2009), (2010), (2011), (2012), (2013), (2014)) AS y(year) LEFT JOIN team_scores AS t ON TRUE
    GROUP BY y.year
),
long AS (
    SELECT year, CAST(coalesce(sum(num_athletes), 0) AS BIGINT) AS long_athletes,
           CAST(coalesce(sum(academic_score), 0) AS BIGINT) AS long_score
    FROM team_long GROUP BY year
)
SELECT w.year, w.wide_athletes, CAST(coalesce(l.long_athletes, 0) AS BIGINT) AS long_athletes,
       w.wide_score, CAST(coalesce(l.long_score, 0) AS BIGINT) AS long_score,
       w.wide_athletes = coalesce(l.long_athletes, 0) AND w.wide_score = coalesce(l.long_score, 0) AS matches
FROM wide AS w LEFT JOIN long AS l ON w.year = l.year
