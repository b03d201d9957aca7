WITH s AS (SELECT
  avg(Soil_pH) AS m_Soil_pH, stddev_pop(Soil_pH) AS s_Soil_pH,
  avg(Soil_Moisture) AS m_Soil_Moisture, stddev_pop(Soil_Moisture) AS s_Soil_Moisture,
  avg(Organic_Carbon) AS m_Organic_Carbon, stddev_pop(Organic_Carbon) AS s_Organic_Carbon,
  avg(Electrical_Conductivity) AS m_Electrical_Conductivity, stddev_pop(Electrical_Conductivity) AS s_Electrical_Conductivity,
  avg(Temperature_C) AS m_Temperature_C, stddev_pop(Temperature_C) AS s_Temperature_C,
  avg(Humidity) AS m_Humidity, stddev_pop(Humidity) AS s_Humidity,
  avg(Rainfall_mm) AS m_Rainfall_mm, stddev_pop(Rainfall_mm) AS s_Rainfall_mm,
  avg(Sunlight_Hours) AS m_Sunlight_Hours, stddev_pop(Sunlight_Hours) AS s_Sunlight_Hours,
  avg(Wind_Speed_kmh) AS m_Wind_Speed_kmh, stddev_pop(Wind_Speed_kmh) AS s_Wind_Speed_kmh,
  avg(Field_Area_hectare) AS m_Field_Area_hectare, stddev_pop(Field_Area_hectare) AS s_Field_Area_hectare,
  avg(Previous_Irrigation_mm) AS m_Previous_Irrigation_mm, stddev_pop(Previous_Irrigation_mm) AS s_Previous_Irrigation_mm
FROM irrigation_train)
SELECT id,
  (Soil_pH - m_Soil_pH) / CASE WHEN s_Soil_pH = 0 OR s_Soil_pH IS NULL THEN 1 ELSE s_Soil_pH END AS Soil_pH,
  (Soil_Moisture - m_Soil_Moisture) / CASE WHEN s_Soil_Moisture = 0 OR s_Soil_Moisture IS NULL THEN 1 ELSE s_Soil_Moisture END AS Soil_Moisture,
  (Organic_Carbon - m_Organic_Carbon) / CASE WHEN s_Organic_Carbon = 0 OR s_Organic_Carbon IS NULL THEN 1 ELSE s_Organic_Carbon END AS Organic_Carbon,
  (Electrical_Conductivity - m_Electrical_Conductivity) / CASE WHEN s_Electrical_Conductivity = 0 OR s_Electrical_Conductivity IS NULL THEN 1 ELSE s_Electrical_Conductivity END AS Electrical_Conductivity,
  (Temperature_C - m_Temperature_C) / CASE WHEN s_Temperature_C = 0 OR s_Temperature_C IS NULL THEN 1 ELSE s_Temperature_C END AS Temperature_C,
  (Humidity - m_Humidity) / CASE WHEN s_Humidity = 0 OR s_Humidity IS NULL THEN 1 ELSE s_Humidity END AS Humidity,
  (Rainfall_mm - m_Rainfall_mm) / CASE WHEN s_Rainfall_mm = 0 OR s_Rainfall_mm IS NULL THEN 1 ELSE s_Rainfall_mm END AS Rainfall_mm,
  (Sunlight_Hours - m_Sunlight_Hours) / CASE WHEN s_Sunlight_Hours = 0 OR s_Sunlight_Hours IS NULL THEN 1 ELSE s_Sunlight_Hours END AS Sunlight_Hours,
  (Wind_Speed_kmh - m_Wind_Speed_kmh) / CASE WHEN s_Wind_Speed_kmh = 0 OR s_Wind_Speed_kmh IS NULL THEN 1 ELSE s_Wind_Speed_kmh END AS Wind_Speed_kmh,
  (Field_Area_hectare - m_Field_Area_hectare) / CASE WHEN s_Field_Area_hectare = 0 OR s_Field_Area_hectare IS NULL THEN 1 ELSE s_Field_Area_hectare END AS Field_Area_hectare,
  (Previous_Irrigation_mm - m_Previous_Irrigation_mm) / CASE WHEN s_Previous_Irrigation_mm = 0 OR s_Previous_Irrigation_mm IS NULL THEN 1 ELSE s_Previous_Irrigation_mm END AS Previous_Irrigation_mm
FROM irrigation_test, s
