SELECT brand, count(*) AS variants, count(*) FILTER (old_price > price) AS discounted,
       100.0 * count(*) FILTER (old_price > price) / count(*) AS discounted_pct,
       avg(100.0 * (old_price - price) / old_price) FILTER (old_price > price AND old_price > 0) AS mean_discount_pct
FROM phone_variants GROUP BY brand
