-- Mean rating per warranty length.
SELECT warranty_months, avg(rating) AS mean_rating, count(*) AS rows
FROM phone_variants WHERE warranty_months IS NOT NULL AND rating IS NOT NULL
GROUP BY warranty_months
