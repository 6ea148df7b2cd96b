-- Missing brightness and refresh rate filled with half-even rounded means.
WITH m AS (SELECT round_even(avg(brightness_nits), 2) AS b, round_even(avg(refresh_hz), 0) AS r
           FROM phone_variants)
SELECT * REPLACE (coalesce(brightness_nits, (SELECT b FROM m)) AS brightness_nits,
                  coalesce(refresh_hz, (SELECT r FROM m)) AS refresh_hz)
FROM phone_variants
