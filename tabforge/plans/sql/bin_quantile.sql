WITH e AS (
  SELECT list_distinct([quantile_cont(Field_Area_hectare, 0.0), quantile_cont(Field_Area_hectare, 0.2), quantile_cont(Field_Area_hectare, 0.4),
                        quantile_cont(Field_Area_hectare, 0.6), quantile_cont(Field_Area_hectare, 0.8), quantile_cont(Field_Area_hectare, 1.0)]) AS fa,
         list_distinct([quantile_cont(Rainfall_mm, 0.0), quantile_cont(Rainfall_mm, 0.2), quantile_cont(Rainfall_mm, 0.4),
                        quantile_cont(Rainfall_mm, 0.6), quantile_cont(Rainfall_mm, 0.8), quantile_cont(Rainfall_mm, 1.0)]) AS rf
  FROM irrigation_train
)
SELECT id,
       CASE WHEN Field_Area_hectare IS NOT NULL THEN CAST(len(list_filter(list_sort(fa)[2:len(fa) - 1], lambda x: x < Field_Area_hectare)) AS INTEGER) END AS field_area_bin,
       CASE WHEN Rainfall_mm IS NOT NULL THEN CAST(len(list_filter(list_sort(rf)[2:len(rf) - 1], lambda x: x < Rainfall_mm)) AS INTEGER) END AS rainfall_bin
FROM irrigation_test, e
