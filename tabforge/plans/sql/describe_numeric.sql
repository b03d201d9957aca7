WITH l AS (
  UNPIVOT (SELECT Soil_pH, Soil_Moisture, Organic_Carbon, Electrical_Conductivity, Temperature_C, Humidity, Rainfall_mm,
                  Sunlight_Hours, Wind_Speed_kmh, Field_Area_hectare, Previous_Irrigation_mm FROM irrigation_train)
  ON COLUMNS(*) INTO NAME column_name VALUE v
)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM l WHERE NOT isnan(v) GROUP BY column_name
