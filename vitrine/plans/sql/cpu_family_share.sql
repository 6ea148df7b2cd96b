-- Rows and share per processor family.
SELECT cpu_family, count(*) AS rows, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM (SELECT CASE WHEN contains(cpu, 'Snapdragon') THEN 'Qualcomm Snapdragon'
                  WHEN contains(cpu, 'Dimensity') THEN 'MediaTek Dimensity'
                  WHEN contains(cpu, 'Apple A') THEN 'Apple A-Series'
                  WHEN contains(cpu, 'Exynos') THEN 'Exynos'
                  ELSE 'Other' END AS cpu_family
      FROM phone_variants)
GROUP BY cpu_family
