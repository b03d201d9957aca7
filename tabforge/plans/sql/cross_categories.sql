WITH n AS (SELECT count(*) AS n FROM irrigation_train),
l AS (
  SELECT 'Crop_Type__Crop_Growth_Stage' AS pair, coalesce(Crop_Type, 'nan') || '__' || coalesce(Crop_Growth_Stage, 'nan') AS level FROM irrigation_train
  UNION ALL SELECT 'Soil_Type__Crop_Type', coalesce(Soil_Type, 'nan') || '__' || coalesce(Crop_Type, 'nan') FROM irrigation_train
  UNION ALL SELECT 'Crop_Type__Soil_Type', coalesce(Crop_Type, 'nan') || '__' || coalesce(Soil_Type, 'nan') FROM irrigation_train
)
SELECT pair, level, count(*) AS n, count(*) / any_value(n.n) AS share FROM l, n GROUP BY pair, level
