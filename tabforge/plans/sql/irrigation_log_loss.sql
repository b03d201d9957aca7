WITH t AS (
  SELECT Irrigation_Need AS y, least(1.0, greatest(0.0, (45 - coalesce(Soil_Moisture, 30)) / 45)) AS t
  FROM irrigation_train WHERE Irrigation_Need IN ('High', 'Low', 'Medium')
), l AS (
  SELECT y, -ln(greatest(1e-15, least(1 - 1e-15,
           CASE y WHEN 'High' THEN t * t WHEN 'Low' THEN (1 - t) * (1 - t) ELSE 2 * t * (1 - t) END))) AS loss FROM t
)
SELECT y AS class, count(*) AS n, avg(loss) AS log_loss FROM l GROUP BY y
UNION ALL SELECT 'all', count(*), avg(loss) FROM l
