-- Ten brands with the largest summed review count, ties by brand.
SELECT CAST(row_number() OVER (ORDER BY total_reviews DESC, brand) AS INTEGER) AS brand_rank,
       brand, total_reviews
FROM (SELECT brand, CAST(sum(review_count) AS BIGINT) AS total_reviews
      FROM phone_variants
      WHERE brand IS NOT NULL AND review_count IS NOT NULL
      GROUP BY brand)
ORDER BY total_reviews DESC, brand
LIMIT 10
