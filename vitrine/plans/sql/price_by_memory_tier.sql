SELECT brand, ram_gb, storage_gb, count(*) AS variants, avg(price) AS mean_price, median(price) AS median_price
FROM phone_variants
WHERE price IS NOT NULL AND ram_gb IS NOT NULL AND storage_gb IS NOT NULL
GROUP BY ALL
