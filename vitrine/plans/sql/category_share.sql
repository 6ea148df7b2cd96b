-- Share of rows per brand and per panel type (present values only).
SELECT 'brand' AS column_name, brand AS value, count(*) AS rows, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM phone_variants WHERE brand IS NOT NULL GROUP BY brand
UNION ALL
SELECT 'panel_type', panel_type, count(*), 100.0 * count(*) / sum(count(*)) OVER ()
FROM phone_variants WHERE panel_type IS NOT NULL GROUP BY panel_type
