-- Rows, distinct whole rows and the duplicates beyond the first of each group.
SELECT (SELECT count(*) FROM phone_variants) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM phone_variants)) AS distinct_rows,
       (SELECT count(*) FROM phone_variants) - (SELECT count(*) FROM (SELECT DISTINCT * FROM phone_variants)) AS duplicates
