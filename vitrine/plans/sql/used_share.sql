-- Used and other rows, and the used share.
SELECT used, other, CASE WHEN used + other > 0 THEN 100.0 * used / (used + other) END AS used_pct
FROM (SELECT count(*) FILTER (WHERE is_used) AS used, count(*) FILTER (WHERE NOT is_used) AS other
      FROM phone_variants)
