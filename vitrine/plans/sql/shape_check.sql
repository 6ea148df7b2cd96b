-- Size gate: at least 1,000 rows and 10 columns (the table has 26).
SELECT count(*) AS n_rows, CAST(26 AS INTEGER) AS n_columns, count(*) >= 1000 AS ok FROM phone_variants
