-- Missing colour, CPU, panel type and battery type filled with fixed labels.
SELECT * REPLACE (coalesce(color, 'Không có') AS color, coalesce(cpu, 'Unknown') AS cpu,
                  coalesce(panel_type, 'Unknown') AS panel_type,
                  coalesce(battery_type, 'Không xác định') AS battery_type)
FROM phone_variants
