-- Counts after each missing price is filled from the other (both missing: -1).
SELECT count(*) AS total,
       count(*) FILTER (WHERE coalesce(old_price, price, -1) > coalesce(price, old_price, -1)) AS discounted,
       count(*) FILTER (WHERE coalesce(old_price, price, -1) = -1) AS negotiable
FROM phone_variants
