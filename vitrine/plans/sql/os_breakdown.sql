-- Rows per OS family and version with family totals, shares and version counts.
WITH pairs AS (
  SELECT split_part(os, ' ', 1) AS family,
         CASE WHEN strpos(os, ' ') > 0 THEN split_part(os, ' ', 2) ELSE 'None' END AS version,
         count(*) AS rows
  FROM phone_variants WHERE os IS NOT NULL GROUP BY 1, 2
)
SELECT family, version, rows,
       sum(rows) OVER (PARTITION BY family) AS family_rows,
       count(*) OVER (PARTITION BY family) AS family_versions,
       100.0 * sum(rows) OVER (PARTITION BY family) / sum(rows) OVER () AS family_pct
FROM pairs
