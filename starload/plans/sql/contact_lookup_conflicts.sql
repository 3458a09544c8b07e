-- Lookup sports (trimmed) listed more than once or flagged other than exactly Y or N.
WITH g AS (
    SELECT regexp_replace(Sport, '^\s+|\s+$', '', 'g') AS sport, Contact FROM contact_lookup
)
SELECT sport, count(*) AS rows,
       coalesce(list_sort(list_distinct(list(Contact) FILTER (WHERE Contact IS NOT NULL))), []) AS flags,
       count(*) FILTER (WHERE Contact IS NULL) AS null_flags,
       bool_or(lower(Contact) = 'y') IS TRUE AND bool_or(lower(Contact) = 'n') IS TRUE AS conflicting
FROM g GROUP BY sport
HAVING count(*) > 1 OR bool_or(Contact IS NULL OR Contact NOT IN ('Y', 'N'))
