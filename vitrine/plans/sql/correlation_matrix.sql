-- Pearson r for every ordered pair of five variables, each over its complete rows.
WITH v AS (SELECT price::DOUBLE AS price, battery_mah, ram_gb, storage_gb, screen_inches FROM phone_variants),
long AS (
  SELECT x, y, xv, yv FROM (
    SELECT unnest(['price','price','price','price','price','battery_mah','battery_mah','battery_mah','battery_mah','battery_mah',
                   'ram_gb','ram_gb','ram_gb','ram_gb','ram_gb','storage_gb','storage_gb','storage_gb','storage_gb','storage_gb',
                   'screen_inches','screen_inches','screen_inches','screen_inches','screen_inches']) AS x,
           unnest(['price','battery_mah','ram_gb','storage_gb','screen_inches','price','battery_mah','ram_gb','storage_gb','screen_inches',
                   'price','battery_mah','ram_gb','storage_gb','screen_inches','price','battery_mah','ram_gb','storage_gb','screen_inches',
                   'price','battery_mah','ram_gb','storage_gb','screen_inches']) AS y,
           unnest([price,price,price,price,price,battery_mah,battery_mah,battery_mah,battery_mah,battery_mah,
                   ram_gb,ram_gb,ram_gb,ram_gb,ram_gb,storage_gb,storage_gb,storage_gb,storage_gb,storage_gb,
                   screen_inches,screen_inches,screen_inches,screen_inches,screen_inches]) AS xv,
           unnest([price,battery_mah,ram_gb,storage_gb,screen_inches,price,battery_mah,ram_gb,storage_gb,screen_inches,
                   price,battery_mah,ram_gb,storage_gb,screen_inches,price,battery_mah,ram_gb,storage_gb,screen_inches,
                   price,battery_mah,ram_gb,storage_gb,screen_inches]) AS yv
    FROM v)
  WHERE xv IS NOT NULL AND yv IS NOT NULL
)
SELECT x, y, n, CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN (CASE WHEN x = y THEN 1.0 ELSE r END) END AS r
FROM (SELECT x, y, count(*) AS n, var_pop(xv) AS vx, var_pop(yv) AS vy, corr(yv, xv) AS r FROM long GROUP BY x, y)
