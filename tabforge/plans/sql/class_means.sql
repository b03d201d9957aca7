WITH l AS (
  UNPIVOT (SELECT Irrigation_Need, Soil_pH, Soil_Moisture, Organic_Carbon, Electrical_Conductivity, Temperature_C, Humidity,
                  Rainfall_mm, Sunlight_Hours, Wind_Speed_kmh, Field_Area_hectare, Previous_Irrigation_mm FROM irrigation_train)
  ON COLUMNS(* EXCLUDE (Irrigation_Need)) INTO NAME column_name VALUE v
), o AS (SELECT column_name, avg(v) AS overall_mean FROM l GROUP BY column_name),
c AS (SELECT column_name, Irrigation_Need, avg(v) AS mean FROM l WHERE Irrigation_Need IS NOT NULL GROUP BY ALL)
SELECT c.column_name, c.Irrigation_Need, mean, overall_mean,
       CASE WHEN overall_mean <> 0 THEN mean / overall_mean END AS ratio
FROM c JOIN o USING (column_name)
