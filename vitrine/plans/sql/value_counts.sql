-- Every present value per scalar column with its count, distinct count and rank.
WITH f AS (
  SELECT 'name' AS column_name, name AS value, NULL::DOUBLE AS num, count(*) AS rows FROM phone_variants WHERE name IS NOT NULL GROUP BY name
  UNION ALL SELECT 'category' AS column_name, category AS value, NULL::DOUBLE AS num, count(*) AS rows FROM phone_variants WHERE category IS NOT NULL GROUP BY category
  UNION ALL SELECT 'warranty_months' AS column_name, CAST(warranty_months AS VARCHAR) AS value, warranty_months::DOUBLE AS num, count(*) AS rows FROM phone_variants WHERE warranty_months IS NOT NULL GROUP BY warranty_months
  UNION ALL SELECT 'rating' AS column_name, CAST(rating AS VARCHAR) AS value, rating::DOUBLE AS num, count(*) AS rows FROM phone_variants WHERE rating IS NOT NULL GROUP BY rating
  UNION ALL SELECT 'review_count' AS column_name, CAST(review_count AS VARCHAR) AS value, review_count::DOUBLE AS num, count(*) AS rows FROM phone_variants WHERE review_count IS NOT NULL GROUP BY review_count
  UNION ALL SELECT 'url' AS column_name, url AS value, NULL::DOUBLE AS num, count(*) AS rows FROM phone_variants WHERE url IS NOT NULL GROUP BY url
  UNION ALL SELECT 'color' AS column_name, color AS value, NULL::DOUBLE AS num, count(*) AS rows FROM phone_variants WHERE color IS NOT NULL GROUP BY color
  UNION ALL SELECT 'price' AS column_name, CAST(price AS VARCHAR) AS value, price::DOUBLE AS num, count(*) AS rows FROM phone_variants WHERE price IS NOT NULL GROUP BY price
  UNION ALL SELECT 'old_price' AS column_name, CAST(old_price AS VARCHAR) AS value, old_price::DOUBLE AS num, count(*) AS rows FROM phone_variants WHERE old_price IS NOT NULL GROUP BY old_price
  UNION ALL SELECT 'os' AS column_name, os AS value, NULL::DOUBLE AS num, count(*) AS rows FROM phone_variants WHERE os IS NOT NULL GROUP BY os
  UNION ALL SELECT 'cpu' AS column_name, cpu AS value, NULL::DOUBLE AS num, count(*) AS rows FROM phone_variants WHERE cpu IS NOT NULL GROUP BY cpu
  UNION ALL SELECT 'ram_gb' AS column_name, CAST(ram_gb AS VARCHAR) AS value, ram_gb::DOUBLE AS num, count(*) AS rows FROM phone_variants WHERE ram_gb IS NOT NULL GROUP BY ram_gb
  UNION ALL SELECT 'storage_gb' AS column_name, CAST(storage_gb AS VARCHAR) AS value, storage_gb::DOUBLE AS num, count(*) AS rows FROM phone_variants WHERE storage_gb IS NOT NULL GROUP BY storage_gb
  UNION ALL SELECT 'battery_mah' AS column_name, CAST(battery_mah AS VARCHAR) AS value, battery_mah::DOUBLE AS num, count(*) AS rows FROM phone_variants WHERE battery_mah IS NOT NULL GROUP BY battery_mah
  UNION ALL SELECT 'design' AS column_name, design AS value, NULL::DOUBLE AS num, count(*) AS rows FROM phone_variants WHERE design IS NOT NULL GROUP BY design
  UNION ALL SELECT 'brand' AS column_name, brand AS value, NULL::DOUBLE AS num, count(*) AS rows FROM phone_variants WHERE brand IS NOT NULL GROUP BY brand
  UNION ALL SELECT 'is_used' AS column_name, CASE WHEN is_used THEN 'true' ELSE 'false' END AS value, NULL::DOUBLE AS num, count(*) AS rows FROM phone_variants WHERE is_used IS NOT NULL GROUP BY is_used
  UNION ALL SELECT 'screen_inches' AS column_name, CAST(screen_inches AS VARCHAR) AS value, screen_inches::DOUBLE AS num, count(*) AS rows FROM phone_variants WHERE screen_inches IS NOT NULL GROUP BY screen_inches
  UNION ALL SELECT 'refresh_hz' AS column_name, CAST(refresh_hz AS VARCHAR) AS value, refresh_hz::DOUBLE AS num, count(*) AS rows FROM phone_variants WHERE refresh_hz IS NOT NULL GROUP BY refresh_hz
  UNION ALL SELECT 'brightness_nits' AS column_name, CAST(brightness_nits AS VARCHAR) AS value, brightness_nits::DOUBLE AS num, count(*) AS rows FROM phone_variants WHERE brightness_nits IS NOT NULL GROUP BY brightness_nits
  UNION ALL SELECT 'panel_type' AS column_name, panel_type AS value, NULL::DOUBLE AS num, count(*) AS rows FROM phone_variants WHERE panel_type IS NOT NULL GROUP BY panel_type
  UNION ALL SELECT 'sim_count' AS column_name, CAST(sim_count AS VARCHAR) AS value, sim_count::DOUBLE AS num, count(*) AS rows FROM phone_variants WHERE sim_count IS NOT NULL GROUP BY sim_count
  UNION ALL SELECT 'battery_type' AS column_name, battery_type AS value, NULL::DOUBLE AS num, count(*) AS rows FROM phone_variants WHERE battery_type IS NOT NULL GROUP BY battery_type
  UNION ALL SELECT 'charging_watts' AS column_name, CAST(charging_watts AS VARCHAR) AS value, charging_watts::DOUBLE AS num, count(*) AS rows FROM phone_variants WHERE charging_watts IS NOT NULL GROUP BY charging_watts
)
SELECT column_name, value, rows, count(*) OVER (PARTITION BY column_name) AS distinct_values,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, num ASC NULLS LAST, value) AS INTEGER) AS rank
FROM f
