-- Missing charging power filled with the least frequent value (ties: smallest).
WITH t AS (SELECT charging_watts AS v FROM phone_variants WHERE charging_watts IS NOT NULL
           GROUP BY charging_watts ORDER BY count(*), charging_watts LIMIT 1)
SELECT * REPLACE (coalesce(charging_watts, (SELECT v FROM t)) AS charging_watts)
FROM phone_variants
