-- Per delivered file: date, arrival, lines, distinct and repeated lines, teams and null scores.
SELECT file_name, CAST(strptime(regexp_extract(file_name, '(\d{8})', 1), '%Y%m%d') AS DATE) AS file_date, min(received_at) AS received_at,
       count(*) AS lines, count(DISTINCT line_number) AS distinct_lines,
       count(*) - count(DISTINCT line_number) AS repeated_lines,
       count(DISTINCT (coalesce(school_name, '') || '|' || coalesce(sport_name, '') || '|'
                       || CAST(school_name IS NULL AS VARCHAR) || CAST(sport_name IS NULL AS VARCHAR))) AS teams,
       CAST(sum(CAST(score_2004 IS NULL AS INTEGER) + CAST(score_2005 IS NULL AS INTEGER) + CAST(score_2006 IS NULL AS INTEGER) + CAST(score_2007 IS NULL AS INTEGER) + CAST(score_2008 IS NULL AS INTEGER) + CAST(score_2009 IS NULL AS INTEGER) + CAST(score_2010 IS NULL AS INTEGER) + CAST(score_2011 IS NULL AS INTEGER) + CAST(score_2012 IS NULL AS INTEGER) + CAST(score_2013 IS NULL AS INTEGER) + CAST(score_2014 IS NULL AS INTEGER)) AS BIGINT) AS null_scores
FROM score_deliveries GROUP BY file_name
