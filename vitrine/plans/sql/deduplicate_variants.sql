-- Each distinct whole row once.
SELECT DISTINCT * FROM phone_variants
