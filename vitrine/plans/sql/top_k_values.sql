-- The k most frequent values of the key attributes (ties: smaller value).
WITH f AS (
  SELECT 'color' AS column_name, 5 AS k, color AS value, NULL::DOUBLE AS num, count(*) AS rows FROM phone_variants WHERE color IS NOT NULL GROUP BY color
  UNION ALL SELECT 'ram_gb', 5, CAST(ram_gb AS VARCHAR), ram_gb::DOUBLE, count(*) FROM phone_variants WHERE ram_gb IS NOT NULL GROUP BY ram_gb
  UNION ALL SELECT 'storage_gb', 5, CAST(storage_gb AS VARCHAR), storage_gb::DOUBLE, count(*) FROM phone_variants WHERE storage_gb IS NOT NULL GROUP BY storage_gb
  UNION ALL SELECT 'charging_watts', 10, CAST(charging_watts AS VARCHAR), charging_watts::DOUBLE, count(*) FROM phone_variants WHERE charging_watts IS NOT NULL GROUP BY charging_watts
  UNION ALL SELECT 'refresh_hz', 4, CAST(refresh_hz AS VARCHAR), refresh_hz::DOUBLE, count(*) FROM phone_variants WHERE refresh_hz IS NOT NULL GROUP BY refresh_hz
  UNION ALL SELECT 'design' AS column_name, 20 AS k, lower(design) AS value, NULL::DOUBLE AS num, count(*) AS rows FROM phone_variants WHERE design IS NOT NULL GROUP BY lower(design)
), r AS (
  SELECT column_name, k, value, rows, row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, num ASC NULLS LAST, value) AS rank FROM f
)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, rows FROM r WHERE rank <= k
