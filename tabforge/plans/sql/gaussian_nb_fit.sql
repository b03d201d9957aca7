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
SELECT l.Irrigation_Need, feature, any_value(prior) AS prior, avg(v) AS mean, var_pop(v) + any_value(e) AS variance
FROM l JOIN pr USING (Irrigation_Need), eps GROUP BY l.Irrigation_Need, feature
