WITH t AS (
  SELECT Irrigation_Need AS actual,
         least(1.0, greatest(0.0, (45 - coalesce(Soil_Moisture, 30)) / 45)) AS t
  FROM irrigation_train WHERE Irrigation_Need IS NOT NULL
), p AS (
  SELECT actual, t * t AS ph, 2 * t * (1 - t) AS pm, (1 - t) * (1 - t) AS pl FROM t
), pred AS (
  SELECT actual, CASE WHEN ph >= pl AND ph >= pm THEN 'High' WHEN pl >= pm THEN 'Low' ELSE 'Medium' END AS predicted FROM p
), grid AS (
  SELECT a.c AS actual, b.c AS predicted FROM (VALUES ('High'), ('Low'), ('Medium')) a(c), (VALUES ('High'), ('Low'), ('Medium')) b(c)
)
SELECT g.actual, g.predicted, count(pred.actual) AS count
FROM grid g LEFT JOIN pred ON g.actual = pred.actual AND g.predicted = pred.predicted
GROUP BY g.actual, g.predicted
