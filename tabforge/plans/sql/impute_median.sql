WITH m AS (
  SELECT quantile_cont(Soil_pH, 0.5) a1, quantile_cont(Soil_Moisture, 0.5) a2, quantile_cont(Organic_Carbon, 0.5) a3,
         quantile_cont(Electrical_Conductivity, 0.5) a4, quantile_cont(Temperature_C, 0.5) a5, quantile_cont(Humidity, 0.5) a6,
         quantile_cont(Rainfall_mm, 0.5) a7, quantile_cont(Sunlight_Hours, 0.5) a8, quantile_cont(Wind_Speed_kmh, 0.5) a9,
         quantile_cont(Field_Area_hectare, 0.5) a10, quantile_cont(Previous_Irrigation_mm, 0.5) a11
  FROM irrigation_train
)
SELECT id, coalesce(Soil_pH, a1) AS Soil_pH, coalesce(Soil_Moisture, a2) AS Soil_Moisture,
       coalesce(Organic_Carbon, a3) AS Organic_Carbon, coalesce(Electrical_Conductivity, a4) AS Electrical_Conductivity,
       coalesce(Temperature_C, a5) AS Temperature_C, coalesce(Humidity, a6) AS Humidity, coalesce(Rainfall_mm, a7) AS Rainfall_mm,
       coalesce(Sunlight_Hours, a8) AS Sunlight_Hours, coalesce(Wind_Speed_kmh, a9) AS Wind_Speed_kmh,
       coalesce(Field_Area_hectare, a10) AS Field_Area_hectare, coalesce(Previous_Irrigation_mm, a11) AS Previous_Irrigation_mm
FROM irrigation_test, m
