-- Thirty equal-width bins per variable from min to max (last bin closed), empty bins included.
WITH v AS (
  SELECT 'warranty_months' AS variable, warranty_months::DOUBLE AS x FROM phone_variants
  UNION ALL SELECT 'rating', rating FROM phone_variants
  UNION ALL SELECT 'review_count', review_count::DOUBLE FROM phone_variants
  UNION ALL SELECT 'battery_mah', battery_mah FROM phone_variants
  UNION ALL SELECT 'screen_inches', screen_inches FROM phone_variants
  UNION ALL SELECT 'brightness_nits', brightness_nits FROM phone_variants
  UNION ALL SELECT 'rear_total', coalesce(list_sum(rear_camera_mp), 0.0) FROM phone_variants
  UNION ALL SELECT 'front_total', coalesce(list_sum(front_camera_mp), 0.0) FROM phone_variants
  UNION ALL SELECT 'discount', (old_price - price)::DOUBLE FROM phone_variants
            WHERE price IS NOT NULL AND old_price IS NOT NULL AND review_count IS NOT NULL
), d AS (SELECT * FROM v WHERE x IS NOT NULL),
r AS (SELECT variable,
             CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
      FROM d GROUP BY variable),
bins AS (SELECT variable, lo, hi, b AS bin,
                lo + (b - 1) * (hi - lo) / 30 AS edge_lo,
                CASE WHEN b = 30 THEN hi ELSE lo + b * (hi - lo) / 30 END AS edge_hi
         FROM r, range(1, 31) t(b))
SELECT bins.variable, CAST(bins.bin AS INTEGER) AS bin, bins.edge_lo, bins.edge_hi,
       count(d.x) AS count
FROM bins LEFT JOIN d ON d.variable = bins.variable
  AND d.x >= bins.edge_lo AND (d.x < bins.edge_hi OR (bins.bin = 30 AND d.x <= bins.edge_hi))
GROUP BY bins.variable, bins.bin, bins.edge_lo, bins.edge_hi
