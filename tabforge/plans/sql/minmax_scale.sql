WITH s AS (SELECT
  min(Soil_pH) AS lo_Soil_pH, max(Soil_pH) AS hi_Soil_pH,
  min(Soil_Moisture) AS lo_Soil_Moisture, max(Soil_Moisture) AS hi_Soil_Moisture,
  min(Organic_Carbon) AS lo_Organic_Carbon, max(Organic_Carbon) AS hi_Organic_Carbon,
  min(Electrical_Conductivity) AS lo_Electrical_Conductivity, max(Electrical_Conductivity) AS hi_Electrical_Conductivity,
  min(Temperature_C) AS lo_Temperature_C, max(Temperature_C) AS hi_Temperature_C,
  min(Humidity) AS lo_Humidity, max(Humidity) AS hi_Humidity,
  min(Rainfall_mm) AS lo_Rainfall_mm, max(Rainfall_mm) AS hi_Rainfall_mm,
  min(Sunlight_Hours) AS lo_Sunlight_Hours, max(Sunlight_Hours) AS hi_Sunlight_Hours,
  min(Wind_Speed_kmh) AS lo_Wind_Speed_kmh, max(Wind_Speed_kmh) AS hi_Wind_Speed_kmh,
  min(Field_Area_hectare) AS lo_Field_Area_hectare, max(Field_Area_hectare) AS hi_Field_Area_hectare,
  min(Previous_Irrigation_mm) AS lo_Previous_Irrigation_mm, max(Previous_Irrigation_mm) AS hi_Previous_Irrigation_mm
FROM irrigation_train)
SELECT id,
  CASE WHEN hi_Soil_pH = lo_Soil_pH THEN CASE WHEN Soil_pH IS NOT NULL THEN 0.0 END ELSE (Soil_pH - lo_Soil_pH) / (hi_Soil_pH - lo_Soil_pH) END AS Soil_pH,
  CASE WHEN hi_Soil_Moisture = lo_Soil_Moisture THEN CASE WHEN Soil_Moisture IS NOT NULL THEN 0.0 END ELSE (Soil_Moisture - lo_Soil_Moisture) / (hi_Soil_Moisture - lo_Soil_Moisture) END AS Soil_Moisture,
  CASE WHEN hi_Organic_Carbon = lo_Organic_Carbon THEN CASE WHEN Organic_Carbon IS NOT NULL THEN 0.0 END ELSE (Organic_Carbon - lo_Organic_Carbon) / (hi_Organic_Carbon - lo_Organic_Carbon) END AS Organic_Carbon,
  CASE WHEN hi_Electrical_Conductivity = lo_Electrical_Conductivity THEN CASE WHEN Electrical_Conductivity IS NOT NULL THEN 0.0 END ELSE (Electrical_Conductivity - lo_Electrical_Conductivity) / (hi_Electrical_Conductivity - lo_Electrical_Conductivity) END AS Electrical_Conductivity,
  CASE WHEN hi_Temperature_C = lo_Temperature_C THEN CASE WHEN Temperature_C IS NOT NULL THEN 0.0 END ELSE (Temperature_C - lo_Temperature_C) / (hi_Temperature_C - lo_Temperature_C) END AS Temperature_C,
  CASE WHEN hi_Humidity = lo_Humidity THEN CASE WHEN Humidity IS NOT NULL THEN 0.0 END ELSE (Humidity - lo_Humidity) / (hi_Humidity - lo_Humidity) END AS Humidity,
  CASE WHEN hi_Rainfall_mm = lo_Rainfall_mm THEN CASE WHEN Rainfall_mm IS NOT NULL THEN 0.0 END ELSE (Rainfall_mm - lo_Rainfall_mm) / (hi_Rainfall_mm - lo_Rainfall_mm) END AS Rainfall_mm,
  CASE WHEN hi_Sunlight_Hours = lo_Sunlight_Hours THEN CASE WHEN Sunlight_Hours IS NOT NULL THEN 0.0 END ELSE (Sunlight_Hours - lo_Sunlight_Hours) / (hi_Sunlight_Hours - lo_Sunlight_Hours) END AS Sunlight_Hours,
  CASE WHEN hi_Wind_Speed_kmh = lo_Wind_Speed_kmh THEN CASE WHEN Wind_Speed_kmh IS NOT NULL THEN 0.0 END ELSE (Wind_Speed_kmh - lo_Wind_Speed_kmh) / (hi_Wind_Speed_kmh - lo_Wind_Speed_kmh) END AS Wind_Speed_kmh,
  CASE WHEN hi_Field_Area_hectare = lo_Field_Area_hectare THEN CASE WHEN Field_Area_hectare IS NOT NULL THEN 0.0 END ELSE (Field_Area_hectare - lo_Field_Area_hectare) / (hi_Field_Area_hectare - lo_Field_Area_hectare) END AS Field_Area_hectare,
  CASE WHEN hi_Previous_Irrigation_mm = lo_Previous_Irrigation_mm THEN CASE WHEN Previous_Irrigation_mm IS NOT NULL THEN 0.0 END ELSE (Previous_Irrigation_mm - lo_Previous_Irrigation_mm) / (hi_Previous_Irrigation_mm - lo_Previous_Irrigation_mm) END AS Previous_Irrigation_mm
FROM irrigation_test, s
