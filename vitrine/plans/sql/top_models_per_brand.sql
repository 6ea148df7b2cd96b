-- Three most-reviewed (brand, name, review_count) triples per brand.
SELECT brand, CAST(model_rank AS INTEGER) AS model_rank, name, review_count
FROM (SELECT brand, name, review_count,
             row_number() OVER (PARTITION BY brand ORDER BY review_count DESC, name DESC) AS model_rank
      FROM (SELECT DISTINCT brand, name, review_count FROM phone_variants
            WHERE brand IS NOT NULL AND name IS NOT NULL AND review_count IS NOT NULL))
WHERE model_rank <= 3
