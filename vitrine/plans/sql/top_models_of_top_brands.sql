-- Three most-reviewed models of each of the ten most-reviewed brands.
WITH top AS (
  SELECT brand, CAST(row_number() OVER (ORDER BY total_reviews DESC, brand) AS INTEGER) AS brand_rank
  FROM (SELECT brand, sum(review_count) AS total_reviews FROM phone_variants
        WHERE brand IS NOT NULL AND review_count IS NOT NULL GROUP BY brand)
  ORDER BY brand_rank LIMIT 10
), ranked AS (
  SELECT brand, name, review_count,
         row_number() OVER (PARTITION BY brand ORDER BY review_count DESC, name DESC) AS model_rank
  FROM (SELECT DISTINCT brand, name, review_count FROM phone_variants
        WHERE brand IS NOT NULL AND name IS NOT NULL AND review_count IS NOT NULL)
)
SELECT t.brand_rank, r.brand, CAST(r.model_rank AS INTEGER) AS model_rank, r.name, r.review_count
FROM ranked r JOIN top t USING (brand)
WHERE r.model_rank <= 3
ORDER BY t.brand_rank, r.model_rank
