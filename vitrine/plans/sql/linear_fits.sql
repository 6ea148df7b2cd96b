-- Least-squares lines: price on RAM and storage, rating on warranty, reviews on positive discounts.
WITH d AS (SELECT old_price - price AS discount, review_count FROM phone_variants
           WHERE price IS NOT NULL AND old_price IS NOT NULL AND review_count IS NOT NULL AND old_price - price > 0),
fits AS (
  SELECT 'price~ram_gb' AS fit, regr_count(price, ram_gb) AS n, regr_sxx(price, ram_gb) AS sxx, regr_syy(price, ram_gb) AS syy,
         regr_sxy(price, ram_gb) AS sxy, regr_avgx(price, ram_gb) AS mx, regr_avgy(price, ram_gb) AS my FROM phone_variants
  UNION ALL
  SELECT 'price~storage_gb', regr_count(price, storage_gb), regr_sxx(price, storage_gb), regr_syy(price, storage_gb),
         regr_sxy(price, storage_gb), regr_avgx(price, storage_gb), regr_avgy(price, storage_gb) FROM phone_variants
  UNION ALL
  SELECT 'rating~warranty_months', regr_count(rating, warranty_months), regr_sxx(rating, warranty_months),
         regr_syy(rating, warranty_months), regr_sxy(rating, warranty_months), regr_avgx(rating, warranty_months),
         regr_avgy(rating, warranty_months) FROM phone_variants
  UNION ALL
  SELECT 'review_count~discount', regr_count(review_count, discount), regr_sxx(review_count, discount),
         regr_syy(review_count, discount), regr_sxy(review_count, discount), regr_avgx(review_count, discount),
         regr_avgy(review_count, discount) FROM d
)
SELECT fit, n,
       CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope,
       CASE WHEN n >= 2 AND sxx > 0 THEN my - (sxy / sxx) * mx END AS intercept,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy * sxy / (sxx * syy) END AS r2
FROM fits
