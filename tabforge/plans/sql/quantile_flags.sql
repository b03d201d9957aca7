WITH q AS (
  SELECT quantile_cont(Humidity, 0.5) AS hum, quantile_cont(Temperature_C, 0.75) AS temp,
         quantile_cont(Soil_Moisture, 0.25) AS moist FROM irrigation_train
)
SELECT id, coalesce(CAST(Humidity >= hum AS INTEGER), 0) AS high_humidity,
       coalesce(CAST(Temperature_C >= temp AS INTEGER), 0) AS hot_temp,
       coalesce(CAST(Soil_Moisture <= moist AS INTEGER), 0) AS low_soil_moisture
FROM irrigation_test, q
