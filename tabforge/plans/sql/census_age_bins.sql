WITH b AS (
  SELECT age, hours_per_week,
         CASE WHEN age > 0 AND age <= 25 THEN 0 WHEN age > 25 AND age <= 35 THEN 1 WHEN age > 35 AND age <= 45 THEN 2
              WHEN age > 45 AND age <= 55 THEN 3 WHEN age > 55 AND age <= 65 THEN 4 WHEN age > 65 AND age <= 100 THEN 5 END AS age_bin,
         CASE WHEN hours_per_week > 0 AND hours_per_week <= 20 THEN 0 WHEN hours_per_week > 20 AND hours_per_week <= 40 THEN 1
              WHEN hours_per_week > 40 AND hours_per_week <= 60 THEN 2 WHEN hours_per_week > 60 AND hours_per_week <= 100 THEN 3 END AS hours_bin
  FROM census_income
)
SELECT age, CAST(age_bin AS INTEGER) AS age_bin, CAST([0, 25, 35, 45, 55, 65][age_bin + 1] AS DOUBLE) AS age_lo,
       CAST([25, 35, 45, 55, 65, 100][age_bin + 1] AS DOUBLE) AS age_hi, hours_per_week, CAST(hours_bin AS INTEGER) AS hours_bin,
       CAST([0, 20, 40, 60][hours_bin + 1] AS DOUBLE) AS hours_lo, CAST([20, 40, 60, 100][hours_bin + 1] AS DOUBLE) AS hours_hi
FROM b
