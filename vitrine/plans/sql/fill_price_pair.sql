-- Each missing price filled from the other; both missing become -1.
SELECT * REPLACE (CAST(coalesce(price, old_price, -1) AS BIGINT) AS price,
                  CAST(coalesce(old_price, price, -1) AS BIGINT) AS old_price)
FROM phone_variants
