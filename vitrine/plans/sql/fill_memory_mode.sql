-- Missing RAM and storage filled with each column's most frequent value (ties: smallest).
WITH r AS (SELECT ram_gb AS v FROM phone_variants WHERE ram_gb IS NOT NULL
           GROUP BY ram_gb ORDER BY count(*) DESC, ram_gb LIMIT 1),
     s AS (SELECT storage_gb AS v FROM phone_variants WHERE storage_gb IS NOT NULL
           GROUP BY storage_gb ORDER BY count(*) DESC, storage_gb LIMIT 1)
SELECT * REPLACE (coalesce(ram_gb, (SELECT v FROM r)) AS ram_gb,
                  coalesce(storage_gb, (SELECT v FROM s)) AS storage_gb)
FROM phone_variants
