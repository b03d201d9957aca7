WITH w AS (
SELECT id,
  CAST(coalesce(Soil_pH, 0.0) AS DOUBLE) AS "f0",
  CAST(coalesce(Soil_Moisture, 0.0) AS DOUBLE) AS "f1",
  CAST(coalesce(Organic_Carbon, 0.0) AS DOUBLE) AS "f2",
  CAST(coalesce(Electrical_Conductivity, 0.0) AS DOUBLE) AS "f3",
  CAST(coalesce(Temperature_C, 0.0) AS DOUBLE) AS "f4",
  CAST(coalesce(Humidity, 0.0) AS DOUBLE) AS "f5",
  CAST(coalesce(Rainfall_mm, 0.0) AS DOUBLE) AS "f6",
  CAST(coalesce(Sunlight_Hours, 0.0) AS DOUBLE) AS "f7",
  CAST(coalesce(Wind_Speed_kmh, 0.0) AS DOUBLE) AS "f8",
  CAST(coalesce(Field_Area_hectare, 0.0) AS DOUBLE) AS "f9",
  CAST(coalesce(Previous_Irrigation_mm, 0.0) AS DOUBLE) AS "f10",
  CAST(coalesce(Soil_pH, 0.0) * coalesce(Soil_pH, 0.0) AS DOUBLE) AS "f11",
  CAST(coalesce(Soil_Moisture, 0.0) * coalesce(Soil_Moisture, 0.0) AS DOUBLE) AS "f12",
  CAST(coalesce(Organic_Carbon, 0.0) * coalesce(Organic_Carbon, 0.0) AS DOUBLE) AS "f13",
  CAST(coalesce(Electrical_Conductivity, 0.0) * coalesce(Electrical_Conductivity, 0.0) AS DOUBLE) AS "f14",
  CAST(coalesce(Temperature_C, 0.0) * coalesce(Temperature_C, 0.0) AS DOUBLE) AS "f15",
  CAST(coalesce(Humidity, 0.0) * coalesce(Humidity, 0.0) AS DOUBLE) AS "f16",
  CAST(coalesce(Rainfall_mm, 0.0) * coalesce(Rainfall_mm, 0.0) AS DOUBLE) AS "f17",
  CAST(coalesce(Sunlight_Hours, 0.0) * coalesce(Sunlight_Hours, 0.0) AS DOUBLE) AS "f18",
  CAST(coalesce(Wind_Speed_kmh, 0.0) * coalesce(Wind_Speed_kmh, 0.0) AS DOUBLE) AS "f19",
  CAST(coalesce(Field_Area_hectare, 0.0) * coalesce(Field_Area_hectare, 0.0) AS DOUBLE) AS "f20",
  CAST(coalesce(Previous_Irrigation_mm, 0.0) * coalesce(Previous_Irrigation_mm, 0.0) AS DOUBLE) AS "f21",
  CAST(coalesce(Soil_pH, 0.0) * coalesce(Soil_Moisture, 0.0) AS DOUBLE) AS "f22",
  CAST(coalesce(Soil_pH, 0.0) * coalesce(Organic_Carbon, 0.0) AS DOUBLE) AS "f23",
  CAST(coalesce(Soil_pH, 0.0) * coalesce(Electrical_Conductivity, 0.0) AS DOUBLE) AS "f24",
  CAST(coalesce(Soil_pH, 0.0) * coalesce(Temperature_C, 0.0) AS DOUBLE) AS "f25",
  CAST(coalesce(Soil_pH, 0.0) * coalesce(Humidity, 0.0) AS DOUBLE) AS "f26",
  CAST(coalesce(Soil_pH, 0.0) * coalesce(Rainfall_mm, 0.0) AS DOUBLE) AS "f27",
  CAST(coalesce(Soil_pH, 0.0) * coalesce(Sunlight_Hours, 0.0) AS DOUBLE) AS "f28",
  CAST(coalesce(Soil_pH, 0.0) * coalesce(Wind_Speed_kmh, 0.0) AS DOUBLE) AS "f29",
  CAST(coalesce(Soil_pH, 0.0) * coalesce(Field_Area_hectare, 0.0) AS DOUBLE) AS "f30",
  CAST(coalesce(Soil_pH, 0.0) * coalesce(Previous_Irrigation_mm, 0.0) AS DOUBLE) AS "f31",
  CAST(coalesce(Soil_Moisture, 0.0) * coalesce(Organic_Carbon, 0.0) AS DOUBLE) AS "f32",
  CAST(coalesce(Soil_Moisture, 0.0) * coalesce(Electrical_Conductivity, 0.0) AS DOUBLE) AS "f33",
  CAST(coalesce(Soil_Moisture, 0.0) * coalesce(Temperature_C, 0.0) AS DOUBLE) AS "f34",
  CAST(coalesce(Soil_Moisture, 0.0) * coalesce(Humidity, 0.0) AS DOUBLE) AS "f35",
  CAST(coalesce(Soil_Moisture, 0.0) * coalesce(Rainfall_mm, 0.0) AS DOUBLE) AS "f36",
  CAST(coalesce(Soil_Moisture, 0.0) * coalesce(Sunlight_Hours, 0.0) AS DOUBLE) AS "f37",
  CAST(coalesce(Soil_Moisture, 0.0) * coalesce(Wind_Speed_kmh, 0.0) AS DOUBLE) AS "f38",
  CAST(coalesce(Soil_Moisture, 0.0) * coalesce(Field_Area_hectare, 0.0) AS DOUBLE) AS "f39",
  CAST(coalesce(Soil_Moisture, 0.0) * coalesce(Previous_Irrigation_mm, 0.0) AS DOUBLE) AS "f40",
  CAST(coalesce(Organic_Carbon, 0.0) * coalesce(Electrical_Conductivity, 0.0) AS DOUBLE) AS "f41",
  CAST(coalesce(Organic_Carbon, 0.0) * coalesce(Temperature_C, 0.0) AS DOUBLE) AS "f42",
  CAST(coalesce(Organic_Carbon, 0.0) * coalesce(Humidity, 0.0) AS DOUBLE) AS "f43",
  CAST(coalesce(Organic_Carbon, 0.0) * coalesce(Rainfall_mm, 0.0) AS DOUBLE) AS "f44",
  CAST(coalesce(Organic_Carbon, 0.0) * coalesce(Sunlight_Hours, 0.0) AS DOUBLE) AS "f45",
  CAST(coalesce(Organic_Carbon, 0.0) * coalesce(Wind_Speed_kmh, 0.0) AS DOUBLE) AS "f46",
  CAST(coalesce(Organic_Carbon, 0.0) * coalesce(Field_Area_hectare, 0.0) AS DOUBLE) AS "f47",
  CAST(coalesce(Organic_Carbon, 0.0) * coalesce(Previous_Irrigation_mm, 0.0) AS DOUBLE) AS "f48",
  CAST(coalesce(Electrical_Conductivity, 0.0) * coalesce(Temperature_C, 0.0) AS DOUBLE) AS "f49",
  CAST(coalesce(Electrical_Conductivity, 0.0) * coalesce(Humidity, 0.0) AS DOUBLE) AS "f50",
  CAST(coalesce(Electrical_Conductivity, 0.0) * coalesce(Rainfall_mm, 0.0) AS DOUBLE) AS "f51",
  CAST(coalesce(Electrical_Conductivity, 0.0) * coalesce(Sunlight_Hours, 0.0) AS DOUBLE) AS "f52",
  CAST(coalesce(Electrical_Conductivity, 0.0) * coalesce(Wind_Speed_kmh, 0.0) AS DOUBLE) AS "f53",
  CAST(coalesce(Electrical_Conductivity, 0.0) * coalesce(Field_Area_hectare, 0.0) AS DOUBLE) AS "f54",
  CAST(coalesce(Electrical_Conductivity, 0.0) * coalesce(Previous_Irrigation_mm, 0.0) AS DOUBLE) AS "f55",
  CAST(coalesce(Temperature_C, 0.0) * coalesce(Humidity, 0.0) AS DOUBLE) AS "f56",
  CAST(coalesce(Temperature_C, 0.0) * coalesce(Rainfall_mm, 0.0) AS DOUBLE) AS "f57",
  CAST(coalesce(Temperature_C, 0.0) * coalesce(Sunlight_Hours, 0.0) AS DOUBLE) AS "f58",
  CAST(coalesce(Temperature_C, 0.0) * coalesce(Wind_Speed_kmh, 0.0) AS DOUBLE) AS "f59",
  CAST(coalesce(Temperature_C, 0.0) * coalesce(Field_Area_hectare, 0.0) AS DOUBLE) AS "f60",
  CAST(coalesce(Temperature_C, 0.0) * coalesce(Previous_Irrigation_mm, 0.0) AS DOUBLE) AS "f61",
  CAST(coalesce(Humidity, 0.0) * coalesce(Rainfall_mm, 0.0) AS DOUBLE) AS "f62",
  CAST(coalesce(Humidity, 0.0) * coalesce(Sunlight_Hours, 0.0) AS DOUBLE) AS "f63",
  CAST(coalesce(Humidity, 0.0) * coalesce(Wind_Speed_kmh, 0.0) AS DOUBLE) AS "f64",
  CAST(coalesce(Humidity, 0.0) * coalesce(Field_Area_hectare, 0.0) AS DOUBLE) AS "f65",
  CAST(coalesce(Humidity, 0.0) * coalesce(Previous_Irrigation_mm, 0.0) AS DOUBLE) AS "f66",
  CAST(coalesce(Rainfall_mm, 0.0) * coalesce(Sunlight_Hours, 0.0) AS DOUBLE) AS "f67",
  CAST(coalesce(Rainfall_mm, 0.0) * coalesce(Wind_Speed_kmh, 0.0) AS DOUBLE) AS "f68",
  CAST(coalesce(Rainfall_mm, 0.0) * coalesce(Field_Area_hectare, 0.0) AS DOUBLE) AS "f69",
  CAST(coalesce(Rainfall_mm, 0.0) * coalesce(Previous_Irrigation_mm, 0.0) AS DOUBLE) AS "f70",
  CAST(coalesce(Sunlight_Hours, 0.0) * coalesce(Wind_Speed_kmh, 0.0) AS DOUBLE) AS "f71",
  CAST(coalesce(Sunlight_Hours, 0.0) * coalesce(Field_Area_hectare, 0.0) AS DOUBLE) AS "f72",
  CAST(coalesce(Sunlight_Hours, 0.0) * coalesce(Previous_Irrigation_mm, 0.0) AS DOUBLE) AS "f73",
  CAST(coalesce(Wind_Speed_kmh, 0.0) * coalesce(Field_Area_hectare, 0.0) AS DOUBLE) AS "f74",
  CAST(coalesce(Wind_Speed_kmh, 0.0) * coalesce(Previous_Irrigation_mm, 0.0) AS DOUBLE) AS "f75",
  CAST(coalesce(Field_Area_hectare, 0.0) * coalesce(Previous_Irrigation_mm, 0.0) AS DOUBLE) AS "f76"
FROM irrigation_train
), l AS (UNPIVOT w ON COLUMNS(* EXCLUDE (id)) INTO NAME k VALUE value)
SELECT id, ['Soil_pH', 'Soil_Moisture', 'Organic_Carbon', 'Electrical_Conductivity', 'Temperature_C', 'Humidity', 'Rainfall_mm', 'Sunlight_Hours', 'Wind_Speed_kmh', 'Field_Area_hectare', 'Previous_Irrigation_mm', 'Soil_pH^2', 'Soil_Moisture^2', 'Organic_Carbon^2', 'Electrical_Conductivity^2', 'Temperature_C^2', 'Humidity^2', 'Rainfall_mm^2', 'Sunlight_Hours^2', 'Wind_Speed_kmh^2', 'Field_Area_hectare^2', 'Previous_Irrigation_mm^2', 'Soil_pH Soil_Moisture', 'Soil_pH Organic_Carbon', 'Soil_pH Electrical_Conductivity', 'Soil_pH Temperature_C', 'Soil_pH Humidity', 'Soil_pH Rainfall_mm', 'Soil_pH Sunlight_Hours', 'Soil_pH Wind_Speed_kmh', 'Soil_pH Field_Area_hectare', 'Soil_pH Previous_Irrigation_mm', 'Soil_Moisture Organic_Carbon', 'Soil_Moisture Electrical_Conductivity', 'Soil_Moisture Temperature_C', 'Soil_Moisture Humidity', 'Soil_Moisture Rainfall_mm', 'Soil_Moisture Sunlight_Hours', 'Soil_Moisture Wind_Speed_kmh', 'Soil_Moisture Field_Area_hectare', 'Soil_Moisture Previous_Irrigation_mm', 'Organic_Carbon Electrical_Conductivity', 'Organic_Carbon Temperature_C', 'Organic_Carbon Humidity', 'Organic_Carbon Rainfall_mm', 'Organic_Carbon Sunlight_Hours', 'Organic_Carbon Wind_Speed_kmh', 'Organic_Carbon Field_Area_hectare', 'Organic_Carbon Previous_Irrigation_mm', 'Electrical_Conductivity Temperature_C', 'Electrical_Conductivity Humidity', 'Electrical_Conductivity Rainfall_mm', 'Electrical_Conductivity Sunlight_Hours', 'Electrical_Conductivity Wind_Speed_kmh', 'Electrical_Conductivity Field_Area_hectare', 'Electrical_Conductivity Previous_Irrigation_mm', 'Temperature_C Humidity', 'Temperature_C Rainfall_mm', 'Temperature_C Sunlight_Hours', 'Temperature_C Wind_Speed_kmh', 'Temperature_C Field_Area_hectare', 'Temperature_C Previous_Irrigation_mm', 'Humidity Rainfall_mm', 'Humidity Sunlight_Hours', 'Humidity Wind_Speed_kmh', 'Humidity Field_Area_hectare', 'Humidity Previous_Irrigation_mm', 'Rainfall_mm Sunlight_Hours', 'Rainfall_mm Wind_Speed_kmh', 'Rainfall_mm Field_Area_hectare', 'Rainfall_mm Previous_Irrigation_mm', 'Sunlight_Hours Wind_Speed_kmh', 'Sunlight_Hours Field_Area_hectare', 'Sunlight_Hours Previous_Irrigation_mm', 'Wind_Speed_kmh Field_Area_hectare', 'Wind_Speed_kmh Previous_Irrigation_mm', 'Field_Area_hectare Previous_Irrigation_mm'][CAST(substr(k, 2) AS INTEGER) + 1] AS feature, value FROM l
