WITH lab AS (
  SELECT *, regexp_replace(trim(income, ' ' || chr(9)), '\.$', '') AS inc FROM census_income
), used AS (
  SELECT *, CASE WHEN inc = '>50K' THEN 1 ELSE 0 END AS y FROM lab WHERE inc IN ('>50K', '<=50K')
), e AS (
  SELECT list_distinct(list_sort([quantile_cont(hours_per_week, 0.0), quantile_cont(hours_per_week, 0.2), quantile_cont(hours_per_week, 0.4),
                        quantile_cont(hours_per_week, 0.6), quantile_cont(hours_per_week, 0.8), quantile_cont(hours_per_week, 1.0)])) AS edges
  FROM used
), tagged AS (
  SELECT y, CAST(coalesce(educational_num >= 13, false) AS INTEGER) AS education, CAST(coalesce(hours_per_week >= 50, false) AS INTEGER) AS hours,
         CASE WHEN age > 0 AND age <= 25 THEN '(0, 25]' WHEN age > 25 AND age <= 35 THEN '(25, 35]' WHEN age > 35 AND age <= 45 THEN '(35, 45]'
              WHEN age > 45 AND age <= 55 THEN '(45, 55]' WHEN age > 55 AND age <= 65 THEN '(55, 65]' WHEN age > 65 AND age <= 100 THEN '(65, 100]' END AS age_s,
         CASE WHEN hours_per_week IS NOT NULL THEN CAST(len(list_filter(list_sort(edges)[2:len(edges) - 1], lambda x: x < hours_per_week)) AS VARCHAR) END AS hours_s,
         CASE WHEN capital_gain IS NOT NULL THEN CAST(CAST(capital_gain > 0 AS INTEGER) AS VARCHAR) END AS gain_s
  FROM used, e
), long AS (
  SELECT m.model, s.kind, s.slice, y, CASE m.model WHEN 'education' THEN education ELSE hours END AS pred
  FROM tagged,
       (VALUES ('education'), ('hours')) m(model),
       LATERAL (SELECT 'age' AS kind, age_s AS slice UNION ALL SELECT 'hours_q', hours_s UNION ALL SELECT 'has_gain', gain_s) s
  WHERE s.slice IS NOT NULL
), grid AS (
  SELECT m.model, g.kind, g.slice FROM (VALUES ('education'), ('hours')) m(model),
  (SELECT 'age' AS kind, unnest(['(0, 25]', '(25, 35]', '(35, 45]', '(45, 55]', '(55, 65]', '(65, 100]']) AS slice
   UNION ALL SELECT 'hours_q', CAST(unnest(range(0, greatest((SELECT len(edges) FROM e) - 1, 1))) AS VARCHAR)
   UNION ALL SELECT 'has_gain', unnest(['0', '1'])) g
)
SELECT grid.model, grid.kind AS slice_kind, grid.slice, count(long.y) AS n,
       CASE WHEN count(long.y) > 0 THEN avg(CASE WHEN long.pred <> long.y THEN 1.0 ELSE 0.0 END) END AS error_rate
FROM grid LEFT JOIN long ON grid.model = long.model AND grid.kind = long.kind AND grid.slice = long.slice
GROUP BY grid.model, grid.kind, grid.slice
