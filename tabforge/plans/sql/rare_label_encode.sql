WITH c AS (
  SELECT nullif(trim(workclass, ' ' || chr(9)), '?') AS workclass, nullif(trim(education, ' ' || chr(9)), '?') AS education,
         nullif(trim(marital_status, ' ' || chr(9)), '?') AS marital_status, nullif(trim(occupation, ' ' || chr(9)), '?') AS occupation,
         nullif(trim(relationship, ' ' || chr(9)), '?') AS relationship, nullif(trim(race, ' ' || chr(9)), '?') AS race,
         nullif(trim(gender, ' ' || chr(9)), '?') AS gender, nullif(trim(native_country, ' ' || chr(9)), '?') AS native_country
  FROM census_income
), l AS (UNPIVOT c ON COLUMNS(*) INTO NAME column_name VALUE level),
n AS (SELECT column_name, level, count(*) AS n FROM l GROUP BY ALL),
s AS (SELECT *, n / sum(n) OVER (PARTITION BY column_name) AS share, count(*) OVER (PARTITION BY column_name) AS levels FROM n)
SELECT column_name, level, n, share, NOT (levels > 10 AND share < 0.01) AS kept,
       CASE WHEN levels > 10 AND share < 0.01 THEN 'Rare' ELSE level END AS encoded
FROM s
