-- Pearson correlation of warranty length and rating.
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(warranty_months) > 0 AND var_pop(rating) > 0
            THEN corr(rating, warranty_months) END AS r
FROM phone_variants WHERE warranty_months IS NOT NULL AND rating IS NOT NULL
