-- Mean review count with and without a positive discount.
SELECT old_price - price > 0 AS has_discount, avg(review_count) AS mean_reviews, count(*) AS rows
FROM phone_variants
WHERE price IS NOT NULL AND old_price IS NOT NULL AND review_count IS NOT NULL
GROUP BY 1
