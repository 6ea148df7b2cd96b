-- Null count and share per column, most missing first (ties in table order).
WITH m AS (
  SELECT 'name' AS column_name, 1 AS position, count(*) FILTER (WHERE name IS NULL) AS missing, count(*) AS n FROM phone_variants
  UNION ALL SELECT 'category' AS column_name, 2 AS position, count(*) FILTER (WHERE category IS NULL) AS missing, count(*) AS n FROM phone_variants
  UNION ALL SELECT 'warranty_months' AS column_name, 3 AS position, count(*) FILTER (WHERE warranty_months IS NULL) AS missing, count(*) AS n FROM phone_variants
  UNION ALL SELECT 'rating' AS column_name, 4 AS position, count(*) FILTER (WHERE rating IS NULL) AS missing, count(*) AS n FROM phone_variants
  UNION ALL SELECT 'review_count' AS column_name, 5 AS position, count(*) FILTER (WHERE review_count IS NULL) AS missing, count(*) AS n FROM phone_variants
  UNION ALL SELECT 'url' AS column_name, 6 AS position, count(*) FILTER (WHERE url IS NULL) AS missing, count(*) AS n FROM phone_variants
  UNION ALL SELECT 'color' AS column_name, 7 AS position, count(*) FILTER (WHERE color IS NULL) AS missing, count(*) AS n FROM phone_variants
  UNION ALL SELECT 'price' AS column_name, 8 AS position, count(*) FILTER (WHERE price IS NULL) AS missing, count(*) AS n FROM phone_variants
  UNION ALL SELECT 'old_price' AS column_name, 9 AS position, count(*) FILTER (WHERE old_price IS NULL) AS missing, count(*) AS n FROM phone_variants
  UNION ALL SELECT 'os' AS column_name, 10 AS position, count(*) FILTER (WHERE os IS NULL) AS missing, count(*) AS n FROM phone_variants
  UNION ALL SELECT 'cpu' AS column_name, 11 AS position, count(*) FILTER (WHERE cpu IS NULL) AS missing, count(*) AS n FROM phone_variants
  UNION ALL SELECT 'ram_gb' AS column_name, 12 AS position, count(*) FILTER (WHERE ram_gb IS NULL) AS missing, count(*) AS n FROM phone_variants
  UNION ALL SELECT 'storage_gb' AS column_name, 13 AS position, count(*) FILTER (WHERE storage_gb IS NULL) AS missing, count(*) AS n FROM phone_variants
  UNION ALL SELECT 'battery_mah' AS column_name, 14 AS position, count(*) FILTER (WHERE battery_mah IS NULL) AS missing, count(*) AS n FROM phone_variants
  UNION ALL SELECT 'design' AS column_name, 15 AS position, count(*) FILTER (WHERE design IS NULL) AS missing, count(*) AS n FROM phone_variants
  UNION ALL SELECT 'brand' AS column_name, 16 AS position, count(*) FILTER (WHERE brand IS NULL) AS missing, count(*) AS n FROM phone_variants
  UNION ALL SELECT 'is_used' AS column_name, 17 AS position, count(*) FILTER (WHERE is_used IS NULL) AS missing, count(*) AS n FROM phone_variants
  UNION ALL SELECT 'screen_inches' AS column_name, 18 AS position, count(*) FILTER (WHERE screen_inches IS NULL) AS missing, count(*) AS n FROM phone_variants
  UNION ALL SELECT 'refresh_hz' AS column_name, 19 AS position, count(*) FILTER (WHERE refresh_hz IS NULL) AS missing, count(*) AS n FROM phone_variants
  UNION ALL SELECT 'brightness_nits' AS column_name, 20 AS position, count(*) FILTER (WHERE brightness_nits IS NULL) AS missing, count(*) AS n FROM phone_variants
  UNION ALL SELECT 'panel_type' AS column_name, 21 AS position, count(*) FILTER (WHERE panel_type IS NULL) AS missing, count(*) AS n FROM phone_variants
  UNION ALL SELECT 'sim_count' AS column_name, 22 AS position, count(*) FILTER (WHERE sim_count IS NULL) AS missing, count(*) AS n FROM phone_variants
  UNION ALL SELECT 'battery_type' AS column_name, 23 AS position, count(*) FILTER (WHERE battery_type IS NULL) AS missing, count(*) AS n FROM phone_variants
  UNION ALL SELECT 'charging_watts' AS column_name, 24 AS position, count(*) FILTER (WHERE charging_watts IS NULL) AS missing, count(*) AS n FROM phone_variants
  UNION ALL SELECT 'rear_camera_mp' AS column_name, 25 AS position, count(*) FILTER (WHERE rear_camera_mp IS NULL) AS missing, count(*) AS n FROM phone_variants
  UNION ALL SELECT 'front_camera_mp' AS column_name, 26 AS position, count(*) FILTER (WHERE front_camera_mp IS NULL) AS missing, count(*) AS n FROM phone_variants
)
SELECT column_name, missing, 100.0 * missing / n AS missing_pct, round_even(100.0 * missing / n, 1) AS missing_pct_1dp,
       CAST(row_number() OVER (ORDER BY missing DESC, position) AS INTEGER) AS rank
FROM m
