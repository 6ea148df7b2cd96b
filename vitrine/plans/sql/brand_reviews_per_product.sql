WITH products AS (
  SELECT brand, url IS NULL AS unlisted, coalesce(url, name) AS product, max(review_count) AS reviews
  FROM phone_variants WHERE review_count IS NOT NULL GROUP BY ALL)
SELECT row_number() OVER (ORDER BY sum(reviews) DESC, brand) AS brand_rank, brand, count(*) AS products,
       sum(reviews)::BIGINT AS total_reviews
FROM products GROUP BY brand
