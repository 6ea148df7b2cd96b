-- Pearson correlation of discount and review count.
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(old_price - price) > 0 AND var_pop(review_count) > 0
            THEN corr(review_count, old_price - price) END AS r
FROM phone_variants
WHERE price IS NOT NULL AND old_price IS NOT NULL AND review_count IS NOT NULL
