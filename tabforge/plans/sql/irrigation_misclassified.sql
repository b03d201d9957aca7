WITH t AS (
  SELECT id, Irrigation_Need AS actual, least(1.0, greatest(0.0, (45 - coalesce(Soil_Moisture, 30)) / 45)) AS t
  FROM irrigation_train
), p AS (SELECT id, actual, t * t AS ph, 2 * t * (1 - t) AS pm, (1 - t) * (1 - t) AS pl FROM t),
pred AS (
  SELECT id, actual, CASE WHEN ph >= pl AND ph >= pm THEN 'High' WHEN pl >= pm THEN 'Low' ELSE 'Medium' END AS predicted,
         ph, pl, pm FROM p
)
SELECT id, actual, predicted,
       CASE predicted WHEN 'High' THEN ph WHEN 'Low' THEN pl ELSE pm END AS p_predicted,
       CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS rank
FROM pred WHERE actual IS NOT NULL AND actual <> predicted
ORDER BY id LIMIT 25
