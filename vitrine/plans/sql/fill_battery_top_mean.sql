-- Missing battery capacity filled with the mean of its ten most frequent values.
WITH t AS (SELECT battery_mah FROM phone_variants WHERE battery_mah IS NOT NULL
           GROUP BY battery_mah ORDER BY count(*) DESC, battery_mah LIMIT 10)
SELECT * REPLACE (coalesce(battery_mah, (SELECT avg(battery_mah) FROM t)) AS battery_mah)
FROM phone_variants
