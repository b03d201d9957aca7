WITH n AS (
  SELECT 0 AS test, * FROM (UNPIVOT (SELECT Soil_pH, Soil_Moisture, Organic_Carbon, Electrical_Conductivity, Temperature_C, Humidity, Rainfall_mm, Sunlight_Hours, Wind_Speed_kmh, Field_Area_hectare, Previous_Irrigation_mm FROM irrigation_train) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL SELECT 1, * FROM (UNPIVOT (SELECT Soil_pH, Soil_Moisture, Organic_Carbon, Electrical_Conductivity, Temperature_C, Humidity, Rainfall_mm, Sunlight_Hours, Wind_Speed_kmh, Field_Area_hectare, Previous_Irrigation_mm FROM irrigation_test) ON COLUMNS(*) INTO NAME column_name VALUE v)
), t AS (
  SELECT 0 AS test, * FROM (UNPIVOT (SELECT Soil_Type, Crop_Type, Crop_Growth_Stage, Season, Irrigation_Type, Water_Source, Mulching_Used, Region FROM irrigation_train) ON COLUMNS(*) INTO NAME column_name VALUE v)
  UNION ALL SELECT 1, * FROM (UNPIVOT (SELECT Soil_Type, Crop_Type, Crop_Growth_Stage, Season, Irrigation_Type, Water_Source, Mulching_Used, Region FROM irrigation_test) ON COLUMNS(*) INTO NAME column_name VALUE v)
), size AS (SELECT (SELECT count(*) FROM irrigation_train) AS a, (SELECT count(*) FROM irrigation_test) AS b),
nc AS (SELECT column_name, v, count(*) FILTER (test = 0) AS a, count(*) FILTER (test = 1) AS b FROM n WHERE NOT isnan(v) GROUP BY ALL),
tc AS (SELECT column_name, v, count(*) FILTER (test = 0) AS a, count(*) FILTER (test = 1) AS b FROM t GROUP BY ALL),
ns AS (SELECT *, sum(a) OVER w AS ca, sum(b) OVER w AS cb, sum(a) OVER p AS na, sum(b) OVER p AS nb
  FROM nc WINDOW w AS (PARTITION BY column_name ORDER BY v), p AS (PARTITION BY column_name)),
ts AS (SELECT *, sum(a) OVER p AS na, sum(b) OVER p AS nb FROM tc WINDOW p AS (PARTITION BY column_name))
SELECT column_name, 'numeric' AS kind, 1 - max(na) / any_value(size.a) AS train_missing, 1 - max(nb) / any_value(size.b) AS test_missing,
       max(abs(ca / na - cb / nb)) AS distance, NULL::DOUBLE AS unseen_share FROM ns, size GROUP BY column_name
UNION ALL
SELECT column_name, 'text', 1 - max(na) / any_value(size.a), 1 - max(nb) / any_value(size.b), sum(abs(ts.a / na - ts.b / nb)) / 2,
       coalesce(sum(ts.b) FILTER (ts.a = 0), 0) / max(nb) FROM ts, size GROUP BY column_name
