WITH t AS (SELECT id, least(1.0, greatest(0.0, (45 - coalesce(Soil_Moisture, 30)) / 45)) AS t FROM irrigation_test),
p AS (SELECT id, t * t AS ph, (1 - t) * (1 - t) AS pl, 2 * t * (1 - t) AS pm FROM t)
SELECT id, [ph, pl, pm] AS probabilities,
       CASE WHEN ph >= pl AND ph >= pm THEN 'High' WHEN pl >= pm THEN 'Low' ELSE 'Medium' END AS label
FROM p
