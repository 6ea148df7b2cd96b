-- Rows per colour family: first word of the colour ('Không có' when missing), capitalized.
SELECT CASE WHEN w = '' THEN NULL ELSE upper(substr(w, 1, 1)) || lower(substr(w, 2)) END AS color_family,
       count(*) AS rows
FROM (SELECT regexp_extract(coalesce(color, 'Không có'), '[^\s\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]+') AS w
      FROM phone_variants)
GROUP BY 1
