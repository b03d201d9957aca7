WITH r AS (
  SELECT * FROM irrigation_train
  WHERE Irrigation_Need IS NOT NULL AND Soil_pH IS NOT NULL AND Soil_Moisture IS NOT NULL AND Organic_Carbon IS NOT NULL
    AND Electrical_Conductivity IS NOT NULL AND Temperature_C IS NOT NULL AND Humidity IS NOT NULL AND Rainfall_mm IS NOT NULL
    AND Sunlight_Hours IS NOT NULL AND Wind_Speed_kmh IS NOT NULL AND Field_Area_hectare IS NOT NULL
    AND Previous_Irrigation_mm IS NOT NULL
), l AS (
  UNPIVOT (SELECT Irrigation_Need, Soil_pH, Soil_Moisture, Organic_Carbon, Electrical_Conductivity, Temperature_C, Humidity,
                  Rainfall_mm, Sunlight_Hours, Wind_Speed_kmh, Field_Area_hectare, Previous_Irrigation_mm FROM r)
  ON COLUMNS(* EXCLUDE (Irrigation_Need)) INTO NAME feature VALUE v
), eps AS (SELECT 1e-9 * max(vp) AS e FROM (SELECT feature, var_pop(v) AS vp FROM l GROUP BY feature)),
pr AS (SELECT Irrigation_Need, count(*) / (SELECT count(*) FROM r) AS prior FROM r GROUP BY Irrigation_Need)
, params AS (
  SELECT l.Irrigation_Need AS cls, feature, any_value(prior) AS prior, avg(v) AS mean, var_pop(v) + any_value(e) AS variance
  FROM l JOIN pr USING (Irrigation_Need), eps GROUP BY l.Irrigation_Need, feature
), tl AS (
  UNPIVOT (SELECT id, Soil_pH, Soil_Moisture, Organic_Carbon, Electrical_Conductivity, Temperature_C, Humidity, Rainfall_mm,
                  Sunlight_Hours, Wind_Speed_kmh, Field_Area_hectare, Previous_Irrigation_mm FROM irrigation_test)
  ON COLUMNS(* EXCLUDE (id)) INTO NAME feature VALUE x
), complete AS (SELECT id FROM tl GROUP BY id HAVING count(x) = 11),
lj AS (
  SELECT tl.id, p.cls, ln(any_value(p.prior)) + sum(-0.5 * ln(2 * pi() * p.variance) - (tl.x - p.mean) ^ 2 / (2 * p.variance)) AS lj
  FROM tl JOIN complete USING (id) JOIN params p ON p.feature = tl.feature GROUP BY tl.id, p.cls
), w AS (
  SELECT id, max(lj) FILTER (WHERE cls = 'High') AS h, max(lj) FILTER (WHERE cls = 'Low') AS lo,
         max(lj) FILTER (WHERE cls = 'Medium') AS m FROM lj GROUP BY id
), pr2 AS (
  SELECT id, exp(h - greatest(h, lo, m)) AS eh, exp(lo - greatest(h, lo, m)) AS el, exp(m - greatest(h, lo, m)) AS em FROM w
), post AS (SELECT id, eh / (eh + el + em) AS p_high, el / (eh + el + em) AS p_low, em / (eh + el + em) AS p_medium FROM pr2)
SELECT t.id, p_high, p_low, p_medium,
       CASE WHEN p_high IS NULL THEN NULL WHEN p_high >= p_low AND p_high >= p_medium THEN 'High'
            WHEN p_low >= p_medium THEN 'Low' ELSE 'Medium' END AS prediction
FROM irrigation_test t LEFT JOIN post USING (id)
