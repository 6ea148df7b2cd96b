-- Missing share, min, interpolated quartiles and max per numeric column, half-even to 2 places.
SELECT 'warranty_months' AS column_name, round_even(100.0 * count(*) FILTER (WHERE warranty_months IS NULL) / count(*), 2) AS missing_pct, round_even(min(warranty_months)::DOUBLE, 2) AS min_value, round_even(quantile_cont(warranty_months::DOUBLE, 0.25), 2) AS q1, round_even(quantile_cont(warranty_months::DOUBLE, 0.5), 2) AS median, round_even(quantile_cont(warranty_months::DOUBLE, 0.75), 2) AS q3, round_even(max(warranty_months)::DOUBLE, 2) AS max_value FROM phone_variants
UNION ALL
SELECT 'rating' AS column_name, round_even(100.0 * count(*) FILTER (WHERE rating IS NULL) / count(*), 2) AS missing_pct, round_even(min(rating)::DOUBLE, 2) AS min_value, round_even(quantile_cont(rating::DOUBLE, 0.25), 2) AS q1, round_even(quantile_cont(rating::DOUBLE, 0.5), 2) AS median, round_even(quantile_cont(rating::DOUBLE, 0.75), 2) AS q3, round_even(max(rating)::DOUBLE, 2) AS max_value FROM phone_variants
UNION ALL
SELECT 'review_count' AS column_name, round_even(100.0 * count(*) FILTER (WHERE review_count IS NULL) / count(*), 2) AS missing_pct, round_even(min(review_count)::DOUBLE, 2) AS min_value, round_even(quantile_cont(review_count::DOUBLE, 0.25), 2) AS q1, round_even(quantile_cont(review_count::DOUBLE, 0.5), 2) AS median, round_even(quantile_cont(review_count::DOUBLE, 0.75), 2) AS q3, round_even(max(review_count)::DOUBLE, 2) AS max_value FROM phone_variants
UNION ALL
SELECT 'price' AS column_name, round_even(100.0 * count(*) FILTER (WHERE price IS NULL) / count(*), 2) AS missing_pct, round_even(min(price)::DOUBLE, 2) AS min_value, round_even(quantile_cont(price::DOUBLE, 0.25), 2) AS q1, round_even(quantile_cont(price::DOUBLE, 0.5), 2) AS median, round_even(quantile_cont(price::DOUBLE, 0.75), 2) AS q3, round_even(max(price)::DOUBLE, 2) AS max_value FROM phone_variants
UNION ALL
SELECT 'old_price' AS column_name, round_even(100.0 * count(*) FILTER (WHERE old_price IS NULL) / count(*), 2) AS missing_pct, round_even(min(old_price)::DOUBLE, 2) AS min_value, round_even(quantile_cont(old_price::DOUBLE, 0.25), 2) AS q1, round_even(quantile_cont(old_price::DOUBLE, 0.5), 2) AS median, round_even(quantile_cont(old_price::DOUBLE, 0.75), 2) AS q3, round_even(max(old_price)::DOUBLE, 2) AS max_value FROM phone_variants
UNION ALL
SELECT 'ram_gb' AS column_name, round_even(100.0 * count(*) FILTER (WHERE ram_gb IS NULL) / count(*), 2) AS missing_pct, round_even(min(ram_gb)::DOUBLE, 2) AS min_value, round_even(quantile_cont(ram_gb::DOUBLE, 0.25), 2) AS q1, round_even(quantile_cont(ram_gb::DOUBLE, 0.5), 2) AS median, round_even(quantile_cont(ram_gb::DOUBLE, 0.75), 2) AS q3, round_even(max(ram_gb)::DOUBLE, 2) AS max_value FROM phone_variants
UNION ALL
SELECT 'storage_gb' AS column_name, round_even(100.0 * count(*) FILTER (WHERE storage_gb IS NULL) / count(*), 2) AS missing_pct, round_even(min(storage_gb)::DOUBLE, 2) AS min_value, round_even(quantile_cont(storage_gb::DOUBLE, 0.25), 2) AS q1, round_even(quantile_cont(storage_gb::DOUBLE, 0.5), 2) AS median, round_even(quantile_cont(storage_gb::DOUBLE, 0.75), 2) AS q3, round_even(max(storage_gb)::DOUBLE, 2) AS max_value FROM phone_variants
UNION ALL
SELECT 'battery_mah' AS column_name, round_even(100.0 * count(*) FILTER (WHERE battery_mah IS NULL) / count(*), 2) AS missing_pct, round_even(min(battery_mah)::DOUBLE, 2) AS min_value, round_even(quantile_cont(battery_mah::DOUBLE, 0.25), 2) AS q1, round_even(quantile_cont(battery_mah::DOUBLE, 0.5), 2) AS median, round_even(quantile_cont(battery_mah::DOUBLE, 0.75), 2) AS q3, round_even(max(battery_mah)::DOUBLE, 2) AS max_value FROM phone_variants
UNION ALL
SELECT 'screen_inches' AS column_name, round_even(100.0 * count(*) FILTER (WHERE screen_inches IS NULL) / count(*), 2) AS missing_pct, round_even(min(screen_inches)::DOUBLE, 2) AS min_value, round_even(quantile_cont(screen_inches::DOUBLE, 0.25), 2) AS q1, round_even(quantile_cont(screen_inches::DOUBLE, 0.5), 2) AS median, round_even(quantile_cont(screen_inches::DOUBLE, 0.75), 2) AS q3, round_even(max(screen_inches)::DOUBLE, 2) AS max_value FROM phone_variants
UNION ALL
SELECT 'refresh_hz' AS column_name, round_even(100.0 * count(*) FILTER (WHERE refresh_hz IS NULL) / count(*), 2) AS missing_pct, round_even(min(refresh_hz)::DOUBLE, 2) AS min_value, round_even(quantile_cont(refresh_hz::DOUBLE, 0.25), 2) AS q1, round_even(quantile_cont(refresh_hz::DOUBLE, 0.5), 2) AS median, round_even(quantile_cont(refresh_hz::DOUBLE, 0.75), 2) AS q3, round_even(max(refresh_hz)::DOUBLE, 2) AS max_value FROM phone_variants
UNION ALL
SELECT 'brightness_nits' AS column_name, round_even(100.0 * count(*) FILTER (WHERE brightness_nits IS NULL) / count(*), 2) AS missing_pct, round_even(min(brightness_nits)::DOUBLE, 2) AS min_value, round_even(quantile_cont(brightness_nits::DOUBLE, 0.25), 2) AS q1, round_even(quantile_cont(brightness_nits::DOUBLE, 0.5), 2) AS median, round_even(quantile_cont(brightness_nits::DOUBLE, 0.75), 2) AS q3, round_even(max(brightness_nits)::DOUBLE, 2) AS max_value FROM phone_variants
UNION ALL
SELECT 'sim_count' AS column_name, round_even(100.0 * count(*) FILTER (WHERE sim_count IS NULL) / count(*), 2) AS missing_pct, round_even(min(sim_count)::DOUBLE, 2) AS min_value, round_even(quantile_cont(sim_count::DOUBLE, 0.25), 2) AS q1, round_even(quantile_cont(sim_count::DOUBLE, 0.5), 2) AS median, round_even(quantile_cont(sim_count::DOUBLE, 0.75), 2) AS q3, round_even(max(sim_count)::DOUBLE, 2) AS max_value FROM phone_variants
UNION ALL
SELECT 'charging_watts' AS column_name, round_even(100.0 * count(*) FILTER (WHERE charging_watts IS NULL) / count(*), 2) AS missing_pct, round_even(min(charging_watts)::DOUBLE, 2) AS min_value, round_even(quantile_cont(charging_watts::DOUBLE, 0.25), 2) AS q1, round_even(quantile_cont(charging_watts::DOUBLE, 0.5), 2) AS median, round_even(quantile_cont(charging_watts::DOUBLE, 0.75), 2) AS q3, round_even(max(charging_watts)::DOUBLE, 2) AS max_value FROM phone_variants
