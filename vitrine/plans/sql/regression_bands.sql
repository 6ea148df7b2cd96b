WITH long AS (
  SELECT 'price~ram_gb' AS fit, ram_gb::DOUBLE AS x, price::DOUBLE AS y FROM phone_variants
  UNION ALL SELECT 'price~storage_gb', storage_gb, price FROM phone_variants
  UNION ALL SELECT 'rating~warranty_months', warranty_months, rating FROM phone_variants
  UNION ALL SELECT 'review_count~discount', old_price - price, review_count FROM phone_variants WHERE old_price > price),
data AS (SELECT * FROM long WHERE x IS NOT NULL AND y IS NOT NULL),
lines AS (
  SELECT fit, count(*) AS n, min(x) AS lo, max(x) AS hi, avg(x) AS m, regr_sxx(y, x) AS s,
         regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
  FROM data GROUP BY fit HAVING min(x) < max(x)),
grid AS (SELECT *, lo + point * (hi - lo) / 99 AS gx FROM lines, range(100) AS r(point)),
errors AS (
  SELECT fit, point, gx, intercept + slope * gx AS fitted,
         sqrt(sum(((1 / n + (gx - m) * (x - m) / s) * (y - intercept - slope * x)) ** 2)) AS error
  FROM grid JOIN data USING (fit) GROUP BY ALL)
SELECT fit, point, gx AS x, fitted, fitted - 1.96 * error AS low, fitted + 1.96 * error AS high FROM errors
