-- Mean and interpolated quartiles of battery capacity and screen size.
SELECT 'battery_mah' AS column_name, count(battery_mah) AS n_values, avg(battery_mah) AS mean,
       quantile_cont(battery_mah, 0.25) AS q1, quantile_cont(battery_mah, 0.5) AS median,
       quantile_cont(battery_mah, 0.75) AS q3
FROM phone_variants
UNION ALL
SELECT 'screen_inches', count(screen_inches), avg(screen_inches), quantile_cont(screen_inches, 0.25),
       quantile_cont(screen_inches, 0.5), quantile_cont(screen_inches, 0.75)
FROM phone_variants
