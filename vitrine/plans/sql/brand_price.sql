-- Mean price per brand among names without 'cũ', brands with more than ten rows.
SELECT CAST(row_number() OVER (ORDER BY mean_price DESC, brand) AS INTEGER) AS rank, brand, mean_price, rows
FROM (SELECT brand, avg(price) AS mean_price, count(*) AS rows
      FROM phone_variants
      WHERE NOT coalesce(contains(name, 'cũ'), false) AND brand IS NOT NULL AND price IS NOT NULL
      GROUP BY brand HAVING count(*) > 10)
