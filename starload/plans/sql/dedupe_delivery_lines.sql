-- Each delivered file line once (copies of a line are identical).
SELECT DISTINCT ON (file_name, line_number) file_name, line_number, received_at, school_id, school_name, sport_code, sport_name, division, athletes_2004, score_2004, athletes_2005, score_2005, athletes_2006, score_2006, athletes_2007, score_2007, athletes_2008, score_2008, athletes_2009, score_2009, athletes_2010, score_2010, athletes_2011, score_2011, athletes_2012, score_2012, athletes_2013, score_2013, athletes_2014, score_2014
FROM score_deliveries
