-- Box-plot numbers per group: quartiles, whiskers within 1.5 IQR, outlier counts.
WITH long AS (
  SELECT 'price_by_ram' AS plot, CAST(ram_gb AS VARCHAR) AS grp, price::DOUBLE AS value FROM phone_variants
  UNION ALL SELECT 'price_by_storage', CAST(storage_gb AS VARCHAR), price::DOUBLE FROM phone_variants
  UNION ALL SELECT 'reviews_by_discount', CASE WHEN old_price - price > 0 THEN 'true' ELSE 'false' END,
                   review_count::DOUBLE FROM phone_variants
            WHERE price IS NOT NULL AND old_price IS NOT NULL AND review_count IS NOT NULL
), d AS (SELECT * FROM long WHERE grp IS NOT NULL AND value IS NOT NULL),
q AS (SELECT plot, grp, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM d GROUP BY plot, grp)
SELECT q.plot, q.grp, q.n, q.q1, q.median, q.q3,
       min(d.value) FILTER (WHERE d.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(d.value) FILTER (WHERE d.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE d.value < q.q1 - 1.5 * (q.q3 - q.q1) OR d.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN d USING (plot, grp)
GROUP BY q.plot, q.grp, q.n, q.q1, q.median, q.q3
